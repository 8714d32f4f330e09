"""Landing zone audits based on file listings and storage notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.feeds.arrivals import FILE_ID, parse_file_notifications
from feedworks.functions.paths import extension, top_folder
from feedworks.functions.text import non_empty
from feedworks.operators.lookup import enrich
from feedworks.operators.records import parse_record_lists
from feedworks.scratch import pin
from feedworks.sources.files import Files


def inventory(listing: DataFrame) -> DataFrame:
    """Aggregate file metadata by bucket, top-level folder and extension, without reading file contents."""
    key = F.col("object_key")
    return listing.groupBy(
        "bucket", top_folder(key).alias("folder"), extension(key).alias("extension")
    ).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("largest_bytes"),
        F.min("modified_at").alias("oldest"),
        F.max("modified_at").alias("newest"),
    )


def reconcile_arrivals(notifications: DataFrame, listing: DataFrame) -> DataFrame:
    """Classify each file as ``missing``, ``unannounced``, ``ok`` (exactly one notification) or ``repeated``."""
    deduplicated = (
        parse_file_notifications(notifications)
        .groupBy(*FILE_ID, "notice_id")
        .agg(F.min("sent_at").alias("sent_at"))
    )
    notified_files = deduplicated.groupBy(*FILE_ID).agg(
        F.count("*").alias("notices"), F.min("sent_at").alias("first_notice")
    )
    joined = notified_files.join(
        listing.select(*FILE_ID, "size_bytes"), list(FILE_ID), "full"
    ).fillna({"notices": 0})
    status = (
        F.when(F.isnull("size_bytes"), "missing")
        .when(F.col("notices") == 0, "unannounced")
        .when(F.col("notices") == 1, "ok")
        .otherwise("repeated")
    )
    return joined.select(
        *FILE_ID, status.alias("status"), "notices", "first_notice", "size_bytes"
    )


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Replace the ``content`` of packed files with its SHA-256 ``digest``, dropping empty files."""
    return (
        files.filter(non_empty("content"))
        .withColumn("digest", F.unhex(F.sha2("content", 256)))
        .drop("content")
    )


def find_duplicate_files(digests: DataFrame) -> DataFrame:
    """Find files whose ``digest`` matches an earlier upload to the same bucket under a different key."""
    uploads = pin(digests.select(*FILE_ID, "modified_at", "digest"))
    digest_groups = uploads.groupBy("bucket", "digest").agg(
        F.min(F.struct("modified_at", "object_key"))["object_key"].alias(
            "original_key"
        ),
        F.count("*").alias("copies"),
    )
    duplicates = enrich(
        uploads, pin(digest_groups.filter("copies > 1")), ["bucket", "digest"], "inner"
    )
    return duplicates.filter(F.col("object_key") != F.col("original_key")).select(
        *FILE_ID, "original_key", "copies"
    )


def unreadable_lines(files: Files) -> DataFrame:
    """List JSON Lines files that contain malformed lines, so their producers can be asked to resend them."""
    lines_by_file = parse_record_lists(files.lines(), StructType()).groupBy(
        "object_key"
    )
    counts = lines_by_file.agg(
        F.count("*").alias("lines"),
        F.count_if(F.isnull("records")).alias("unreadable_lines"),
    )
    return counts.filter("unreadable_lines > 0")
