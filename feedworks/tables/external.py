"""Keyed tables backed by external stores (JDBC and Apache Phoenix)."""

import math
import uuid
from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedworks.functions.text import named
from feedworks.operators.ranking import latest_per_key
from feedworks.scratch import pin
from feedworks.session import is_local_mode
from feedworks.tables.base import KeyedTable

_MIN_ROWS_PER_RANGE = 10_000

# Maximum number of leading key values to push down as an IN filter. Above this, a range filter is used.
_MAX_FILTER_KEYS = 10_000

_STAGED_COPY = "staged_copy"
_STAGED_PART = "staged_part"

# Column name suffix for doubles stored as text.
_AS_TEXT = "_as_text"

# Derby can't compare CLOB columns, so disable predicate pushdown and filter in Spark.
EMBEDDED_OPTIONS = {"pushDownPredicate": "false"}


class _ExternalTable(KeyedTable):
    """Base class for stores that overwrite rows unconditionally, so sequences are compared in Spark before writing."""

    def write(self, df: DataFrame) -> None:
        if self.sequence_by:
            df = pin(df)
            stored_df = self._stored_sequences(
                df.select(*map(named, self.keys))
            ).withColumn("_incoming", F.lit(False))
            combined_df = df.withColumn("_incoming", F.lit(True)).unionByName(
                stored_df, allowMissingColumns=True
            )
            latest_df = latest_per_key(
                combined_df, self.keys, [*self.sequence_by, "_incoming"]
            )
            df = latest_df.filter("_incoming").drop("_incoming")
        self._replace_rows(df)

    @abstractmethod
    def _stored_sequences(self, keys_df: DataFrame) -> DataFrame:
        """Fetch and materialize the stored key and sequence columns for ``keys_df``, without a full table scan."""

    @abstractmethod
    def _replace_rows(self, df: DataFrame) -> None:
        """Insert the rows, replacing any existing rows with the same keys."""


class PhoenixTable(_ExternalTable):
    """An Apache Phoenix table. Its Spark connector upserts by primary key on every write and does not support deletes.

    ``connector`` is the data source format name, which varies by version. ``options`` are passed through unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        zookeeper_url: str,
        name: str,
        keys: Sequence[str],
        sequence_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        connector: str = "phoenix",
    ):
        super().__init__(spark, keys, sequence_by, options=options)
        self._options = {**self.options, "table": name, "zkUrl": zookeeper_url}
        self._connector = connector

    def read(self) -> DataFrame:
        return self.spark.read.format(self._connector).options(**self._options).load()

    def discard(self, df: DataFrame) -> None:
        """Do nothing, because the Phoenix connector does not support deletes."""

    def _stored_sequences(self, keys_df: DataFrame) -> DataFrame:
        leading_key = named(self.keys[0])
        values = [
            value
            for (value,) in keys_df.select(leading_key)
            .distinct()
            .limit(_MAX_FILTER_KEYS + 1)
            .collect()
        ]
        if len(values) <= _MAX_FILTER_KEYS:
            pushdown_filter = leading_key.isin(values)
        else:
            pushdown_filter = leading_key.between(
                *keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
            )
        stored_df = (
            self.read()
            .filter(pushdown_filter)
            .select(*map(named, (*self.keys, *self.sequence_by)))
        )
        return pin(stored_df.join(keys_df, list(self.keys), "left_semi"))

    def _replace_rows(self, df: DataFrame) -> None:
        df.write.format(self._connector).options(**self._options).mode("append").save()


class JdbcTable(_ExternalTable):
    """A keyed table in a JDBC database that supports standard SQL.

    Spark's JDBC writer can only append or overwrite, so the executors write to a staging table over at most
    ``max_connections`` connections, and a single transaction merges it into the target. Values are never altered: one
    that doesn't fit fails the write. String keys are limited to ``max_key_length`` characters. For databases without
    NaN and infinity, ``doubles_as_text`` stores doubles losslessly in text columns with an ``_as_text`` suffix.
    ``options``, such as credentials, are passed unchanged to Spark's JDBC data source.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        keys: Sequence[str],
        sequence_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
        max_key_length: int = 4000,
        doubles_as_text: bool = False,
    ):
        super().__init__(spark, keys, sequence_by, options=options)
        self._name = name
        self._options = {**self.options, "url": url}
        self._connections = max_connections
        self._key_length = max_key_length
        self._doubles_as_text = doubles_as_text
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(url)

    def create(self, schema: StructType) -> "JdbcTable":
        """Create the table if it does not exist, using the key columns as the primary key."""
        if not self._exists(self._name):
            column_defs = ", ".join(
                map(
                    self._definition,
                    self._encoded(self.spark.createDataFrame([], schema)).schema,
                )
            )
            self._execute(
                f"CREATE TABLE {self._name} ({column_defs}, PRIMARY KEY ({self._quoted(self.keys)}))"
            )
        return self

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned into ranges of the leading key column with balanced row counts."""
        leading_key = self._quoted(self.keys[:1])
        row_count = int(self._value_of(f"SELECT COUNT(*) FROM {self._name}"))
        stride = max(math.ceil(row_count / self._connections), _MIN_ROWS_PER_RANGE)
        lower_bounds, upper_bounds = ["1 = 1"], []
        # Offset each bound from the previous one, so finding all bounds takes a single pass over the index.
        for _ in range(stride, row_count, stride):
            query = f"SELECT {leading_key} FROM {self._name} WHERE {lower_bounds[-1]} ORDER BY {leading_key}"
            if (
                bound := self._value_of(
                    f"{query} OFFSET {stride} ROWS FETCH FIRST 1 ROWS ONLY"
                )
            ) is not None:
                lower_bounds.append(
                    f"{leading_key} >= {self._dialect.compileValue(bound)}"
                )
                upper_bounds.append(
                    f"{leading_key} < {self._dialect.compileValue(bound)}"
                )
        return self._scan(
            self._name,
            [
                f"{low} AND {high}"
                for low, high in zip(lower_bounds, [*upper_bounds, "1 = 1"])
            ],
        )

    def discard(self, df: DataFrame) -> None:
        with self._staged(df.select(*map(named, self.keys))) as staging:
            self._execute(self._deletion(staging))

    def _stored_sequences(self, keys_df: DataFrame) -> DataFrame:
        partition = F.pmod(F.xxhash64(*map(named, self.keys)), F.lit(self._connections))
        with self._staged(keys_df.withColumn(_STAGED_PART, partition)) as staging:
            partition = self._quoted([_STAGED_PART])
            query = f"(SELECT t.*, s.{partition} FROM {staging} s JOIN {self._name} t ON {self._same_key('s', 't')}) matched"
            stored_df = self._scan(
                query, [f"{partition} = {index}" for index in range(self._connections)]
            )
            return pin(stored_df.select(*map(named, (*self.keys, *self.sequence_by))))

    def _replace_rows(self, df: DataFrame) -> None:
        df = self._encoded(df)
        columns = self._quoted(df.columns)
        row_id = self._quoted([_STAGED_COPY])
        # A task retried after committing leaves duplicates, so tag each row. Spark's uuid() would repeat on retry.
        tagged_df = df.withColumn(
            _STAGED_COPY, F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
        )
        with self._staged(tagged_df) as staging:
            dedup_filter = f"s.{row_id} = (SELECT MIN(c.{row_id}) FROM {staging} c WHERE {self._same_key('c', 's')})"
            insert_sql = f"INSERT INTO {self._name} ({columns}) SELECT {columns} FROM {staging} s WHERE {dedup_filter}"
            self._execute(self._deletion(staging), insert_sql)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table indexed on the keys, yield its name, and drop it on exit."""
        staging = f"{self._name}_{uuid.uuid4().hex[:16]}"
        options = {
            **self._options,
            "dbtable": staging,
            "numPartitions": self._connections,
        }
        # Use VARCHAR, because some databases can't compare the type Spark uses for strings by default.
        varchar_cols = [
            field.name
            for field in df.schema
            if _is_string_field(field) and field.name in (*self.keys, _STAGED_COPY)
        ]
        if varchar_cols:
            options["createTableColumnTypes"] = ", ".join(
                f"`{name}` VARCHAR({self._key_length})" for name in varchar_cols
            )
        for name in set(varchar_cols) - {_STAGED_COPY}:
            error = F.raise_error(
                f"{name} is longer than {self._key_length} characters"
            )
            df = df.withColumn(
                name,
                F.when(F.length(named(name)) > self._key_length, error).otherwise(
                    named(name)
                ),
            )
        try:
            df.write.format("jdbc").options(**options).save()
            self._execute(
                f"CREATE INDEX staged_{uuid.uuid4().hex[:16]} ON {staging} ({self._quoted(self.keys)})"
            )
            yield staging
        finally:
            if self._exists(staging):
                self._execute(f"DROP TABLE {staging}")

    def _deletion(self, staging: str) -> str:
        subquery = f"SELECT 1 FROM {staging} s WHERE {self._same_key('s', self._name)}"
        return f"DELETE FROM {self._name} WHERE EXISTS ({subquery})"

    def _same_key(self, left: str, right: str) -> str:
        return " AND ".join(
            f"{left}.{self._quoted([key])} = {right}.{self._quoted([key])}"
            for key in self.keys
        )

    def _encoded(self, df: DataFrame) -> DataFrame:
        def encode_column(field: StructField) -> Column:
            as_text = (
                self._doubles_as_text
                and isinstance(field.dataType, DoubleType)
                and field.name not in self.keys
            )
            return (
                named(field.name).cast("string").alias(field.name + _AS_TEXT)
                if as_text
                else named(field.name)
            )

        return df.select(*map(encode_column, df.schema))

    def _scan(self, relation: str, predicates: list[str]) -> DataFrame:
        """Read a table or subquery with one partition per predicate."""

        def decode_column(name: str) -> Column:
            as_text = self._doubles_as_text and name.endswith(_AS_TEXT)
            return (
                named(name).cast("double").alias(name.removesuffix(_AS_TEXT))
                if as_text
                else named(name)
            )

        df = self.spark.read.jdbc(
            self._options["url"],
            relation,
            predicates=predicates,
            properties=self._options,
        )
        return df.select(*map(decode_column, df.columns))

    def _definition(self, field: StructField) -> str:
        is_key = field.name in self.keys
        sql_type = (
            f"VARCHAR({self._key_length})"
            if is_key and _is_string_field(field)
            else self._sql_type(field)
        )
        return f"{self._quoted([field.name])} {sql_type}{' NOT NULL' if is_key else ''}"

    def _exists(self, table: str) -> bool:
        with self._connection() as connection:
            return self._jdbc("JdbcUtils").tableExists(
                connection, self._jdbc_options(table)
            )

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        connection = self._dialect.createConnectionFactory(
            self._jdbc_options(self._name)
        ).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def _value_of(self, query: str) -> Any:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return result_set.getObject(1) if result_set.next() else None

    def _quoted(self, names: Sequence[str]) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, names))

    def _sql_type(self, field: StructField) -> str:
        spark_type = self.spark._jsparkSession.parseDataType(field.dataType.json())
        return (
            self._jdbc("JdbcUtils")
            .getJdbcType(spark_type, self._dialect)
            .databaseTypeDefinition()
        )

    def _jdbc_options(self, table: str) -> Any:
        options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": table}
        )
        return self._jdbc("JdbcOptionsInWrite")(options)

    def _jdbc(self, class_name: str) -> Any:
        return getattr(
            self.spark._jvm,
            f"org.apache.spark.sql.execution.datasources.jdbc.{class_name}",
        )


def create_embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database for local testing. Derby ships with Spark."""
    if not is_local_mode(spark):
        raise ValueError(
            "the executors of a cluster can't reach an embedded database, so name a store that they can"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def open_embedded_table(
    spark: SparkSession, name: str, keys: Sequence[str], sequence_by: Sequence[str] = ()
) -> JdbcTable:
    """Return a table backed by a new embedded database. Call ``create`` on it before use."""
    return JdbcTable(
        spark,
        create_embedded_database(spark),
        name,
        keys,
        sequence_by,
        EMBEDDED_OPTIONS,
        doubles_as_text=True,
    )


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)
