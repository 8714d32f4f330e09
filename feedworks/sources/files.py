"""Readers for landed text files, stored in a folder or packed into a table with one file per row.

All readers split lines the same way, regardless of file size or name: a line ends at LF, and one trailing CR is stripped.
Every reader returns ``ORIGIN_COLUMNS`` along with the data. Spark prunes them from jobs that don't use them.
"""

import re
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feedworks import storage
from feedworks.functions.text import decode_utf8
from feedworks.session import READ_HIDDEN_FILES
from feedworks.sources.buckets import Bucket, open_bucket
from feedworks.streaming.runner import file_stream_reader

ORIGIN_COLUMNS = ("object_key", "modified_at", "position")
FILE_ORDER = ("modified_at", "object_key", "position", "record_no")

_SCHEME_AND_HOST = r"^[A-Za-z0-9+.-]+:(//[^/]*)?"
_WILDCARD = r"[\\*?\[\]{}]"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# With a separator and quote that never occur in text, Spark's CSV reader returns whole lines and drops each file's header.
_LINE_READER_OPTIONS = {
    "schema": "value string",
    "lineSep": "\n",
    "sep": chr(0xFFFF) + chr(0xFFFE),
    "quote": chr(0xFFFE),
}


class Files(ABC):
    """A batch or streaming source of text files."""

    @abstractmethod
    def lines(self, header: bool = False) -> DataFrame:
        """Return each non-blank line as ``text``, skipping the first in each file if ``header`` is set."""

    @abstractmethod
    def documents(self) -> DataFrame:
        """Return one row per non-blank file, with its full content as ``text``."""

    def csv(self, schema: StructType, header: bool) -> DataFrame:
        """Parse each line as a CSV row, mapping fields to ``schema`` by position."""
        return self.lines(header).select(
            *ORIGIN_COLUMNS, F.inline(F.array(F.from_csv("text", schema.toDDL())))
        )


class FolderFiles(Files):
    """Files read recursively from a folder with Spark's built-in readers, which split large files across tasks.

    Those readers skip names that start with ``_`` or ``.``, so such files are listed and read separately. With ``watch``
    set, this is a streaming source that reads each new file once and treats hidden files as in-progress writes.
    ``pattern`` restricts the files to a Spark glob pattern, which never matches hidden names.
    """

    def __init__(self, bucket: Bucket, watch: bool = False, pattern: str | None = None):
        self._bucket = bucket
        self._watch = watch
        self._pattern = pattern
        self._path = pattern or _escape_glob(f"{bucket.uri}/")

    def lines(self, header: bool = False) -> DataFrame:
        reader = self._reader()
        raw_df = (
            reader.csv(self._path, header=True, **_LINE_READER_OPTIONS)
            if header
            else reader.text(self._path, lineSep="\n")
        )
        visible_df = self._texts(raw_df).withColumn(
            "text", _strip_carriage_return(F.col("text"))
        )
        return (
            visible_df.unionByName(self._hidden.lines(header))
            if self._hidden
            else visible_df
        )

    def documents(self) -> DataFrame:
        visible_df = self._texts(self._reader().text(self._path, wholetext=True))
        return (
            visible_df.unionByName(self._hidden.documents())
            if self._hidden
            else visible_df
        )

    @cached_property
    def _hidden(self) -> Files | None:
        if (
            self._watch
            or self._pattern
            or self._bucket.spark.conf.get(READ_HIDDEN_FILES, "true").lower() != "true"
        ):
            return None
        hidden_df = self._bucket.hidden_files()
        return None if hidden_df is None else ListedFiles(self._bucket, hidden_df)

    def _texts(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(_not_blank(F.col("value"))).select(
            *self._origin(), _decode_content(F.col("value")).alias("text")
        )

    def _reader(self) -> DataFrameReader | DataStreamReader:
        if self._watch:
            return file_stream_reader(self._bucket.spark)
        return self._bucket.spark.read.option("recursiveFileLookup", True)

    def _origin(self) -> list[Column]:
        root = re.sub(_SCHEME_AND_HOST, "", self._bucket.uri)
        encoded_path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return [
            self._bucket.key_column(F.substr(path, F.lit(len(root) + 2))).alias(
                "object_key"
            ),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("position"),
        ]


class PackedFiles(Files):
    """Files stored as rows of ``object_key``, ``modified_at`` and ``content`` in a batch or streaming DataFrame.

    This avoids the overhead of listing and opening large numbers of small files.
    """

    def __init__(self, files_df: DataFrame):
        self._files = files_df.withColumns(
            {"position": F.lit(0).cast("bigint"), "opens_file": F.lit(True)}
        )

    def lines(self, header: bool = False) -> DataFrame:
        return _split_lines(self._files, header)

    def documents(self) -> DataFrame:
        return self._files.select(
            *ORIGIN_COLUMNS, _decode_content(F.col("content")).alias("text")
        ).filter(_not_blank(F.col("text")))


class ListedFiles(Files):
    """Bucket files listed in a DataFrame of ``object_key``, ``size_bytes`` and ``modified_at``.

    The executors read them directly, so there is no restriction on file count, name or size. If the listing has a
    ``stored_as`` column, files are read from that key and ``object_key`` is only an identifier.
    """

    def __init__(self, bucket: Bucket, listing_df: DataFrame):
        self._bucket = bucket
        self._listing = listing_df
        self._key = "stored_as" if "stored_as" in listing_df.columns else "object_key"

    def lines(self, header: bool = False) -> DataFrame:
        return _split_lines(self._bucket.line_blocks(self._listing, self._key), header)

    def documents(self) -> DataFrame:
        return PackedFiles(self._bucket.fetch(self._listing, self._key)).documents()


# A folder, a file, a glob such as in/*.csv, a bucket, or a DataFrame of packed files.
FileSource = Files | Bucket | DataFrame | str


def open_files(spark: SparkSession, source: FileSource, watch: bool = False) -> Files:
    """Return a reader for ``source``. ``watch`` streams a path or bucket and has no effect on packed files."""
    if isinstance(source, Files):
        return source
    if isinstance(source, DataFrame):
        return PackedFiles(source)
    if isinstance(source, Bucket) or storage.is_folder(spark, source):
        return FolderFiles(open_bucket(spark, source), watch)
    path = storage.qualify_path(spark, source)
    is_file = storage.exists(spark, path)
    # Keys are relative to the file's parent folder, or to the last folder before the glob's first wildcard.
    literal_prefix = path if is_file else re.split(_WILDCARD, path)[0]
    folder, _, name = literal_prefix.rpartition("/")
    bucket = Bucket(spark, f"{folder}/")
    if is_file and name.startswith(("_", ".")) and not watch:
        return ListedFiles(
            bucket,
            bucket.describe(spark.range(1).select(F.lit(name).alias("object_key"))),
        )
    return FolderFiles(bucket, watch, _escape_glob(path) if is_file else path)


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``record_no`` so that ``FILE_ORDER`` sorts records by modification time, key and position in the file.

    Apply this to a batch or micro-batch directly after reading, before any shuffle. ``position`` identifies a line or
    a file block, and in both cases a single task processes its records in order.
    """
    return df.withColumn("record_no", F.monotonically_increasing_id())


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(_WILDCARD, r"\\\g<0>", path)


def _split_lines(blocks_df: DataFrame, header: bool) -> DataFrame:
    lines = F.posexplode(
        F.filter(F.split(decode_utf8("content"), "\n"), _not_blank)
    ).alias("number", "line")
    lines_df = blocks_df.select(*ORIGIN_COLUMNS, "opens_file", lines)
    if header:
        lines_df = lines_df.filter((F.col("number") > 0) | ~F.col("opens_file"))
    position = F.col("position") + F.col("number")
    text = _strip_carriage_return(_strip_bom(F.col("line")))
    return lines_df.select(
        "object_key", "modified_at", position.alias("position"), text.alias("text")
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def _decode_content(content: Column) -> Column:
    return decode_utf8(_strip_bom(content.cast("string")))


def _not_blank(text: Column) -> Column:
    return text.rlike(rf"[^\x00-\x20{_BYTE_ORDER_MARK}]")
