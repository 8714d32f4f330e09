"""Tests for loading landed files from the local filesystem. The truncated and malformed files are synthetic."""

import gzip
import os
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.feeds.arrivals import FILE_ID
from feedworks.feeds.daily import DAILY_SCHEMA
from feedworks.jobs import arrivals, loads
from feedworks.session import overridden
from feedworks.sinks.archives import read_archive
from feedworks.sources.buckets import Bucket
from feedworks.sources.files import FolderFiles, ListedFiles, PackedFiles, open_files
from feedworks.streaming.runner import drain
from feedworks.tables import FolderTable
from tests.support import at, to_row_multiset, encode_value, write_files, rows, send


def daily_line(count, /, **fields):
    return (
        encode_value(
            {
                "Country": "Aland",
                "Type": "Confirmed",
                "Date": 0,
                "Count": count,
                **fields,
            }
        )
        + b"\n"
    )


def set_file_mtime(path, hours):
    os.utime(path, (at(hours).timestamp(),) * 2)


def test_csv_load_maps_columns_by_position_and_appends_on_rerun(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {
            "day=1/a.csv": '\nUpdated,ID\r\n007,"x,y",""\r\nUpdated,ID\n',
            "empty.csv": "",
        },
    )
    for _ in range(2):
        loads.load_regional_reports(spark, source, str(tmp_path / "archive"))
    archive_df = spark.read.parquet(str(tmp_path / "archive"))
    assert len(archive_df.columns) == 15
    expected_per_load = to_row_multiset(("007", "x,y", None), ("Updated", "ID", None))
    assert (
        rows(archive_df.select("ID", "Updated", "Confirmed"))
        == expected_per_load + expected_per_load
    )


@pytest.mark.parametrize("schema", [None, DAILY_SCHEMA])
def test_daily_counts_load_reports_inferred_schema_and_preserves_archive_types(
    spark, tmp_path, schema
):
    lines = (
        daily_line(1, count="other case")
        + daily_line(2.5)
        + daily_line(3, Country=None)
        + b'{"Country": "cut'
    )
    source = write_files(tmp_path / "in", {"a.json": lines})
    inferred_schema = loads.load_daily_counts(
        spark, source, str(tmp_path / "archive"), schema=schema
    )
    archive_df = spark.read.parquet(str(tmp_path / "archive")).select(
        "type_count", "epoch_date", "Country_Latest"
    )
    assert rows(archive_df) == to_row_multiset((1, 0, None), (None, 0, None))
    assert (
        inferred_schema is None
        if schema
        else "Count: DECIMAL" in inferred_schema and "count: STRING" in inferred_schema
    )


def test_subsequent_loads_append_despite_schema_drift(spark, tmp_path):
    counts_path = str(tmp_path / "counts")
    notices_path = str(tmp_path / "notices")
    for batch_id, (difference, latitude, data) in enumerate(
        [(1.5, 2.5, "text"), (1, None, {"level": 2})]
    ):
        files = {
            "daily": daily_line(1, Difference=difference, Latitude=latitude),
            "travel": {"data": data},
        }
        folder = write_files(tmp_path / f"lot-{batch_id}", files)
        loads.load_daily_counts(spark, f"{folder}/daily", counts_path)
        loads.load_travel_notices(spark, f"{folder}/travel", notices_path)
    assert rows(
        spark.read.parquet(counts_path).select("Difference", "Latitude")
    ) == to_row_multiset((1.5, 2.5), (1.0, None))
    assert rows(spark.read.parquet(notices_path).select("data")) == to_row_multiset(
        ("text",), ('{"level":2}',)
    )


@pytest.mark.parametrize("header", [False, True])
@pytest.mark.parametrize("bytes_per_task", [25, 5000])
def test_csv_parsing_is_consistent_across_file_names_split_sizes_and_readers(
    spark, tmp_path, header, bytes_per_task
):
    content = '\N{ZERO WIDTH NO-BREAK SPACE}\r\n \nid,text\r\n1,a\rb\n\n2,"c,d"\r\n#3, é\\ \r\r\n\0,\n5,last\r'.encode()
    records = [
        ("id", "text"),
        ("1", "a\rb"),
        ("2", "c,d"),
        ("#3", " é\\ \r"),
        ("\0", None),
        ("5", "last"),
    ][header:]
    keys = ["a.csv", "_b.csv", ".c.csv", "_d/e.csv", "_day=1/f.csv"]
    bucket = Bucket(
        spark,
        write_files(
            tmp_path, {**dict.fromkeys(keys, content), "_temporary/g.csv": content}
        ),
    )
    listing_df = bucket.listing().filter(F.col("object_key").isin(keys))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": bytes_per_task}):
        for reader in (
            FolderFiles(bucket),
            ListedFiles(bucket, listing_df),
            PackedFiles(bucket.fetch(listing_df)),
        ):
            actual_df = reader.csv(
                StructType.fromDDL("id string, text string"), header
            ).select("object_key", "id", "text")
            assert rows(actual_df) == to_row_multiset(
                *[(key, *record) for key in keys for record in records]
            )


def test_orc_conversion_includes_hidden_json_files_and_skips_logs(spark, tmp_path):
    files = {
        key: {"city": key}
        for key in ("a.json", "_b.json", ".c.json", "d.JSON", "run.log")
    }
    loads.convert_reverse_geocodes(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "orc")
    )
    assert rows(
        spark.read.orc(str(tmp_path / "orc")).select("city")
    ) == to_row_multiset(("a.json",), ("_b.json",), (".c.json",))


@pytest.mark.parametrize(
    ("source", "keys"),
    [("*/a*.csv", ["x/a[1].csv", "y/a.csv"]), ("x/a[1].csv", ["a[1].csv"])],
)
def test_open_files_accepts_glob_or_single_file(spark, tmp_path, source, keys):
    folder = write_files(
        tmp_path, dict.fromkeys(["x/a[1].csv", "x/b.csv", "y/a.csv"], "line")
    )
    assert (
        sorted(
            row.object_key
            for row in open_files(spark, f"{folder}/{source}").lines().collect()
        )
        == keys
    )


def test_travel_notices_load_uses_explicit_nested_schema(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {
            "a.json": '[\n{"location": "Alda",\n"data": {"level": 2}}\n]',
            "cut.json": "[\n{",
        },
    )
    schema = "location string, data struct<level: bigint>"
    loads.load_travel_notices(
        spark, source, str(tmp_path / "archive"), schema=schema, now=at()
    )
    archive_df = spark.read.parquet(str(tmp_path / "archive")).select(
        "location", "data.level", "insert_date"
    )
    assert rows(archive_df) == to_row_multiset(
        ("Alda", 2, int(at().timestamp())), (None, None, int(at().timestamp()))
    )


def test_orc_conversion_rejects_existing_target(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.json": {"city": "Alda", "postalCode": 7, "extra": 1}}
    )
    loads.convert_reverse_geocodes(spark, source, str(tmp_path / "orc"))
    for target in (source, str(tmp_path / "orc")):
        with pytest.raises(FileExistsError):
            loads.convert_reverse_geocodes(spark, source, target)
    assert rows(spark.read.orc(str(tmp_path / "orc"))) == to_row_multiset(
        (None, "Alda", None, None, None, None, "7")
    )


def test_typed_reports_are_partitioned_by_date_and_rejects_keep_raw_text(
    spark, tmp_path
):
    source = write_files(
        tmp_path / "in", {"a.csv": "header\n1,03/04/2024, 12\n2,4 March,N/A\n"}
    )
    loads.load_typed_regional_reports(
        spark, source, str(tmp_path / "typed"), str(tmp_path / "rejects")
    )
    typed_df = read_archive(spark, str(tmp_path / "typed")).select(
        "report_id", "report_date", "confirmed", "bad_fields"
    )
    assert rows(typed_df) == to_row_multiset(
        (1, date(2024, 3, 4), 12, 0), (2, None, None, 2)
    )
    assert (tmp_path / "typed" / "report_date=2024-03-04").is_dir()
    rejects_df = read_archive(spark, str(tmp_path / "rejects"))
    assert rows(rejects_df.select("Updated", "Confirmed")) == to_row_multiset(
        ("4 March", "N/A")
    )


def test_watch_landing_folder_ingests_each_file_once_and_preserves_keys(
    spark, tmp_path
):
    folder = tmp_path / "a [landing]+é%"
    archive_path = str(tmp_path / "archive")
    keys = ["day=1/a b+c.csv", "day=2/100% é.csv", "%41.csv"]
    for i, key in enumerate(keys):
        write_files(folder, {key: f"header\n{i}\n"})
        set_file_mtime(folder / key, hours=-i * 24 * 30)
        drain(
            arrivals.watch_landing_folder,
            spark,
            str(folder),
            "regional",
            archive_path,
            str(tmp_path / "checkpoint"),
        )
    assert rows(
        read_archive(spark, archive_path).select("ID", "source_key")
    ) == to_row_multiset(*zip("012", keys))


@pytest.fixture
def announce_and_ingest(spark, tmp_path):
    """Send file notifications for bucket ``counts``, run the job, and return its ledger rows and archive row count."""

    def run(hours, *keys):
        records = [
            {"s3": {"bucket": {"name": "counts"}, "object": {"key": key}}}
            for key in keys
        ]
        payloads = [encode_value({"Records": records}).decode(), "unreadable"]
        send(
            tmp_path / "notices",
            pa.table({"sent_at": [at(hours)] * 2, "payload": payloads}),
        )
        dir_names = ("notices", "store", "archive", "ledger", "checkpoint")
        notifications, store, archive, ledger, checkpoint = (
            str(tmp_path / name) for name in dir_names
        )
        buckets = {"daily": "counts"}
        targets = {"daily": archive}
        drain(
            arrivals.ingest_on_arrival,
            spark,
            notifications,
            store,
            buckets,
            targets,
            ledger,
            checkpoint,
        )
        return (
            rows(FolderTable(spark, ledger, FILE_ID).read().drop("bucket")),
            read_archive(spark, archive).count(),
        )

    return run


def test_ingest_on_arrival_splits_large_files_and_decompresses_gzip(
    spark, tmp_path, announce_and_ingest
):
    content = b"".join(map(daily_line, range(500)))
    write_files(
        tmp_path / "store" / "counts",
        {
            "_d/[a]*.json": content,
            "_hidden": content,
            "b.json.gz": gzip.compress(content),
        },
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        ledger_rows, _ = announce_and_ingest(1, "_d/[a]*.json", "_hidden", "b.json.gz")
    assert ledger_rows == to_row_multiset(
        ("_d/[a]*.json", at(1), 500), ("_hidden", at(1), 500), ("b.json.gz", at(1), 500)
    )
    large_file_df = read_archive(spark, str(tmp_path / "archive")).filter(
        "source_key = '_d/[a]*.json'"
    )
    assert large_file_df.selectExpr("input_file_name()").distinct().count() > 1


def test_ingest_on_arrival_loads_each_file_from_its_bucket_once(
    tmp_path, announce_and_ingest
):
    write_files(
        tmp_path / "store",
        {
            "counts/a b.json": daily_line(1) * 2,
            "counts/_empty": "",
            "outside.json": daily_line(3),
        },
    )
    initial_ledger = to_row_multiset(("a b.json", at(1), 2), ("_empty", at(1), 0))
    missing_keys = "late.json", "../outside.json", "n" * 300, "a+b.json/below", "%00"
    assert announce_and_ingest(
        1, "a+b.json", "a%20b.json", "_empty", *missing_keys
    ) == (initial_ledger, 2)
    write_files(tmp_path / "store", {"counts/late.json": daily_line(4)})
    assert announce_and_ingest(2, "a+b.json", "late.json") == (
        initial_ledger + to_row_multiset(("late.json", at(2), 1)),
        3,
    )
