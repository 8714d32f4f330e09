"""Keyed tables, which hold one row per key and are updated by upserts."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedworks.tables.base import KeyedTable
from feedworks.tables.external import JdbcTable, PhoenixTable
from feedworks.tables.folder import FolderTable
from feedworks.tables.stores import Store

__all__ = [
    "FolderTable",
    "JdbcTable",
    "KeyedTable",
    "PhoenixTable",
    "Store",
    "Table",
    "open_table",
]

# A table instance or its address: a folder path, "jdbc:<url>#<table>", "phoenix:<ZooKeeper URL>#<table>", or
# "store:<profile file>#<table>" for a store that needs credentials or options.
Table = KeyedTable | str


def open_table(
    spark: SparkSession,
    table: Table,
    keys: Sequence[str],
    sequence_by: Sequence[str] = (),
    null_keys: bool = False,
) -> KeyedTable:
    """Open a table by address. An existing table must satisfy the given ``keys``, ``sequence_by`` and ``null_keys``."""
    opened = (
        table
        if isinstance(table, KeyedTable)
        else _open_table_by_address(spark, table, keys, sequence_by, null_keys)
    )
    if set(opened.keys) != set(keys):
        raise ValueError(f"the table is keyed by {opened.keys}, not by {tuple(keys)}")
    if sequence_by and opened.sequence_by != tuple(sequence_by):
        raise ValueError(
            f"the table is sequenced by {opened.sequence_by}, not by {tuple(sequence_by)}"
        )
    if null_keys and not opened.null_keys:
        raise ValueError("the table does not take null as a key value")
    return opened


def _open_table_by_address(
    spark: SparkSession,
    address: str,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    null_keys: bool,
) -> KeyedTable:
    if not address.startswith(("jdbc:", "phoenix:", "store:")):
        return FolderTable(spark, address, keys, sequence_by, null_keys)
    store_address, _, table_name = address.rpartition("#")
    if not store_address:
        raise ValueError(
            "the address of an external table must end in '#' and the table's name"
        )
    return Store.parse(store_address).table(spark, table_name, keys, sequence_by)
