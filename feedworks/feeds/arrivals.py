"""Object store event notifications for new files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.paths import decode_key

NOTIFICATION_SCHEMA = "notice_id bigint, sent_at timestamp, payload string"
FILE_ID = ("bucket", "object_key")


def parse_file_notifications(notifications: DataFrame) -> DataFrame:
    """Explode each notification's ``payload`` into one row per file record, preserving the other columns.

    Adds ``record_no``, ``bucket`` and the decoded ``object_key``. Malformed notifications produce no rows.
    """
    passthrough_cols = [name for name in notifications.columns if name != "payload"]
    records = F.try_variant_get(
        F.try_parse_json("payload"), "$.Records", "array<variant>"
    )
    files_df = notifications.select(
        *passthrough_cols, F.posexplode(records).alias("record_no", "record")
    ).select(
        *passthrough_cols,
        "record_no",
        F.try_variant_get("record", "$.s3.bucket.name", "string").alias("bucket"),
        decode_key(F.try_variant_get("record", "$.s3.object.key", "string")).alias(
            "object_key"
        ),
    )
    return files_df.dropna(subset=list(FILE_ID))


def parse_notification_paths(
    notifications: DataFrame, scheme: str = "s3a"
) -> DataFrame:
    """Like :func:`parse_file_notifications`, but combine the bucket and key into a ``path`` column."""
    path = F.concat(F.lit(f"{scheme}://"), "bucket", F.lit("/"), "object_key")
    return (
        parse_file_notifications(notifications).withColumn("path", path).drop(*FILE_ID)
    )
