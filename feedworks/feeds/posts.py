"""Public social media posts, delivered as JSON messages interleaved with the service's control messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.feeds.json_feed import JsonFeed
from feedworks.operators.messages import ARRIVAL_ORDER, filter_by_marker

POSTS = JsonFeed(
    """{"created_at": "Mon Jan 01 00:00:00 +0000 2024", "id": 1, "text": "good morning #example",
        "user": {"id": 2, "screen_name": "someone", "created_at": "Sun Jan 01 00:00:00 +0000 2023"}, "lang": "en"}"""
)

# Posts have this field; delete and rate-limit notices don't.
POST_MARKER = "created_at"

_HASHTAG_PATTERN = r"#([A-Za-z0-9_]+)"


def extract_post_texts(
    messages: DataFrame, marker: str = POST_MARKER, sample: str | None = None
) -> DataFrame:
    """Return the arrival-order columns and nullable ``text`` of each message containing the ``marker`` substring."""
    return POSTS.with_sample(sample).parse(
        filter_by_marker(messages, marker), ["text"], keep=ARRIVAL_ORDER
    )


def tags(text: Column | str) -> Column:
    """Extract distinct hashtags, lowercased and without the leading ``#``."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(_HASHTAG_PATTERN)), F.lower)
    )
