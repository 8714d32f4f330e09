"""Fake Kafka and Phoenix connectors for testing without external services.

Each fake treats its address as a folder path. It reads input rows from ``rows.pickle`` in that folder, and captures
the options of each reader and writer there, along with any rows written.
"""

import pickle
import sys
import uuid
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import datasource


def read_captured(folder: Path, kind: str) -> list:
    return [
        pickle.loads(path.read_bytes()) for path in sorted(folder.glob(f"{kind}-*"))
    ]


def stage_source_rows(folder: Path, rows: list[tuple]) -> str:
    (folder / "rows.pickle").write_bytes(pickle.dumps(rows))
    return str(folder)


class _Endpoint:
    def __init__(self, role, options):
        self.folder = Path(options.get("kafka.bootstrap.servers") or options["zkurl"])
        self.leave(role, {name.lower(): value for name, value in options.items()})

    def leave(self, kind, value):
        (self.folder / f"{kind}-{uuid.uuid4().hex}").write_bytes(pickle.dumps(value))

    def provided(self):
        return iter(pickle.loads((self.folder / "rows.pickle").read_bytes()))

    def write(self, iterator):
        for row in iterator:
            self.leave("row", row.asDict())
        return datasource.WriterCommitMessage()


class _Reader(_Endpoint, datasource.DataSourceReader):
    def read(self, partition):
        return self.provided()


class _StreamReader(_Endpoint, datasource.DataSourceStreamReader):
    def initialOffset(self):
        return {"read": False}

    def latestOffset(self):
        return {"read": True}

    def partitions(self, start, end):
        return [datasource.InputPartition(0)]

    def read(self, partition):
        return self.provided()


class _Writer(_Endpoint, datasource.DataSourceWriter):
    pass


class _StreamWriter(_Endpoint, datasource.DataSourceStreamWriter):
    pass


class _Connector(datasource.DataSource):
    def reader(self, schema):
        return _Reader("reader", self.options)

    def streamReader(self, schema):
        return _StreamReader("reader", self.options)

    def writer(self, schema, overwrite):
        assert not overwrite
        return _Writer("writer", self.options)

    def streamWriter(self, schema, overwrite):
        return _StreamWriter("writer", self.options)


class FakeKafkaDataSource(_Connector):
    @classmethod
    def name(cls):
        return "kafka_double"

    def schema(self):
        return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


class FakePhoenixDataSource(_Connector):
    @classmethod
    def name(cls):
        return "phoenix"

    def schema(self):
        return "id bigint, name string, version bigint"


cloudpickle.register_pickle_by_value(sys.modules[__name__])
