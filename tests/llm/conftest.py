import pytest

from feedworks.session import overridden


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": 2}):
        yield
