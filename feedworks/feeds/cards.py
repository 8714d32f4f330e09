"""Card payments, delivered as pipe-delimited text messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import decode_utf8, split_fields, whole_number
from feedworks.operators.messages import ARRIVAL_ORDER
from feedworks.operators.records import evaluate_once

# Payment fields, in the order they appear in a message.
PAYMENT_FIELDS = (
    "cc_num",
    "payment_id",
    "epoch_seconds",
    "merchant",
    "category",
    "amount",
    "channel",
    "country",
    "home_country",
    "km_from_home",
    "is_fraud",
)


def card_payments(messages: DataFrame) -> DataFrame:
    """Return the arrival-order columns, raw ``value`` and string fields, dropping messages with too few fields."""
    value = decode_utf8("msg_value")
    split_df = messages.select(
        *ARRIVAL_ORDER,
        value.alias("value"),
        evaluate_once(split_fields(value, "|")).alias("fields")
    )
    fields = [
        F.get("fields", index).alias(name) for index, name in enumerate(PAYMENT_FIELDS)
    ]
    return split_df.filter(F.size("fields") >= len(PAYMENT_FIELDS)).select(
        *ARRIVAL_ORDER, "value", *fields
    )


def fraud_label() -> Column:
    """Return the fraud flag if it parses as the integer 0 or 1, otherwise null."""
    flag = whole_number("is_fraud")
    return F.when(flag == 1, 1).when(flag == 0, 0)


def is_flagged() -> Column:
    return whole_number("is_fraud") == 1
