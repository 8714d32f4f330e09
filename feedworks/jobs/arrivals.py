"""Streaming jobs that ingest each landed file exactly once, using directory listing or storage notifications."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedworks import storage
from feedworks.feeds.arrivals import (
    FILE_ID,
    NOTIFICATION_SCHEMA,
    parse_file_notifications,
)
from feedworks.feeds.daily import daily_counts
from feedworks.feeds.geocodes import reverse_geocodes
from feedworks.feeds.regional import regional_reports
from feedworks.feeds.travel import travel_notices
from feedworks.operators.sizing import fits_broadcast
from feedworks.scratch import pin
from feedworks.sinks.archives import BatchArchive, archive_stream
from feedworks.sources.buckets import resolve_bucket
from feedworks.sources.files import (
    ORIGIN_COLUMNS,
    Files,
    FileSource,
    ListedFiles,
    PackedFiles,
    open_files,
)
from feedworks.streaming.memory import foreach_batch_once
from feedworks.streaming.runner import Trigger, file_stream_reader
from feedworks.tables import FolderTable
from feedworks.tables.folder import hash_bucket

_KEY_HASH_BUCKETS = 1 << 24

FILE_FEEDS: Mapping[str, Callable[[Files], DataFrame]] = {
    "regional": regional_reports,
    "daily": daily_counts,
    "travel": travel_notices,
    "geo": reverse_geocodes,
}


def watch_landing_folder(
    spark: SparkSession,
    source: FileSource,
    feed: str,
    target: str,
    checkpoint: str,
    *,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Archive the rows of each new file in a landing folder exactly once, with its object key as ``source_key``.

    ``feed`` is ``regional``, ``daily``, ``travel`` or ``geo``.
    """
    if feed not in FILE_FEEDS:
        raise ValueError(f"feed must be one of {sorted(FILE_FEEDS)}, not {feed!r}")
    return archive_stream(
        _records(feed, open_files(spark, source, watch=True)),
        target,
        checkpoint,
        trigger,
    )


def ingest_on_arrival(
    spark: SparkSession,
    notices: DataFrame | str,
    store: DataFrame | str,
    buckets: Mapping[str, str],
    targets: Mapping[str, str],
    ledger_folder: str,
    checkpoint: str,
    *,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Load each file named in a storage notification into its feed's archive once, even with duplicate notifications.

    ``notices`` is a stream with ``sent_at`` and ``payload`` columns, or a folder of Parquet files with those columns.
    ``store`` is the object store root, such as ``s3a://``, or a table of packed files. ``buckets`` and ``targets`` map
    each feed to its bucket and archive. The ledger is a keyed table of loaded files, with their ``first_notice`` and
    ``rows_loaded``. Notifications for missing files or other buckets are skipped.
    """
    if not buckets or not set(buckets) == set(targets) <= set(FILE_FEEDS):
        raise ValueError(
            f"buckets and targets must name the same feeds, out of {sorted(FILE_FEEDS)}"
        )
    archives = {
        feed: BatchArchive(spark, target, checkpoint)
        for feed, target in targets.items()
    }
    claims = BatchArchive(spark, storage.join(checkpoint, "claims"), checkpoint)
    ledger = FolderTable(spark, ledger_folder, FILE_ID, bucket=hash_bucket(FILE_ID))

    def load_feed(feed: str, batch_id: int) -> DataFrame:
        """Parse one feed's files directly into its archive and return the archived row count per file."""
        archives[feed].append(
            _records(
                feed, _read_claimed_files(claims.read(batch_id), store, buckets[feed])
            ),
            batch_id,
        )
        file_id = F.lit(buckets[feed]).alias("bucket"), F.col("source_key").alias(
            "object_key"
        )
        return (
            archives[feed]
            .read(batch_id)
            .groupBy(*file_id)
            .agg(F.count("*").alias("rows_loaded"))
        )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        notified_files = pin(
            batch.groupBy(*FILE_ID).agg(F.min("sent_at").alias("first_notice"))
        )
        existing_entries = (
            pin(ledger.read(matching=notified_files)) if batch_id else None
        )
        # Persist the batch's file list on the first attempt, so a replay can't pick up files that landed later.
        if not claims.holds(batch_id):
            new_files = (
                notified_files
                if existing_entries is None
                else notified_files.join(existing_entries, list(FILE_ID), "left_anti")
            )
            claims.append(
                _filter_existing_files(new_files, store, list(buckets.values())),
                batch_id,
            )
        row_counts = reduce(
            DataFrame.unionByName, [load_feed(feed, batch_id) for feed in buckets]
        )
        loaded_files = claims.read(batch_id).select(*FILE_ID, "first_notice")
        entries = loaded_files.join(row_counts, list(FILE_ID), "left").fillna(
            {"rows_loaded": 0}
        )
        ledger.write(
            entries
            if existing_entries is None
            else entries.unionByName(
                _get_ledger_corrections(existing_entries, notified_files)
            )
        )

    stream = (
        file_stream_reader(spark).schema(NOTIFICATION_SCHEMA).parquet(notices)
        if isinstance(notices, str)
        else notices
    )
    notifications = parse_file_notifications(
        stream.select("sent_at", "payload")
    ).filter(F.col("bucket").isin(*buckets.values()))
    return foreach_batch_once(notifications, ledger, ingest_batch, checkpoint, trigger)


def _records(feed: str, files: Files) -> DataFrame:
    return (
        FILE_FEEDS[feed](files)
        .withColumn("source_key", F.col("object_key"))
        .drop(*ORIGIN_COLUMNS)
    )


def _filter_existing_files(
    files: DataFrame, store: DataFrame | str, buckets: list[str]
) -> DataFrame:
    """Filter to the files that exist in the store, without reading their contents."""
    if isinstance(store, DataFrame):
        return files.join(
            store.filter(F.col("bucket").isin(buckets)).select(*FILE_ID),
            list(FILE_ID),
            "left_semi",
        )
    spark = files.sparkSession
    bucket_dfs = [
        resolve_bucket(spark, store, name).describe(
            files.filter(F.col("bucket") == name)
        )
        for name in buckets
    ]
    return reduce(DataFrame.unionByName, bucket_dfs)


def _read_claimed_files(
    claimed_files: DataFrame, store: DataFrame | str, bucket: str
) -> Files:
    bucket_files = claimed_files.filter(F.col("bucket") == bucket)
    if isinstance(store, str):
        return ListedFiles(
            resolve_bucket(bucket_files.sparkSession, store, bucket), bucket_files
        )
    packed_files = store.filter(F.col("bucket") == bucket)
    keys = bucket_files.select("object_key")
    if fits_broadcast(keys):
        return PackedFiles(
            packed_files.join(F.broadcast(keys), "object_key", "left_semi")
        )
    # Prefilter on a bounded, broadcast set of key hashes to keep nearly all non-matching files out of the shuffle.
    key_hash = F.pmod(F.xxhash64("object_key"), F.lit(_KEY_HASH_BUCKETS))
    claimed_hashes = F.broadcast(keys.select(key_hash.alias("slot")).distinct())
    candidate_files = packed_files.withColumn("slot", key_hash).join(
        claimed_hashes, "slot", "left_semi"
    )
    return PackedFiles(candidate_files.join(keys, "object_key", "left_semi"))


def _get_ledger_corrections(
    existing_entries: DataFrame, notified_files: DataFrame
) -> DataFrame:
    """Return corrected ledger entries for loaded files whose earliest notification arrived out of order."""
    joined = existing_entries.withColumnRenamed("first_notice", "noted").join(
        notified_files, list(FILE_ID)
    )
    return joined.filter(F.col("first_notice") < F.col("noted")).drop("noted")
