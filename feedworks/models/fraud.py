"""Logistic regression model that estimates the fraud probability of card payments."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.feeds.cards import fraud_label
from feedworks.functions.text import decimal_number, empty_as_null, whole_number
from feedworks.scratch import pin

# Feature hashing needs no vocabulary, so an unseen category simply has no weight.
_NUM_HASHED_FEATURES = 1 << 12
_SECONDS_PER_DAY = 86_400
_SECONDS_PER_DAY_PART = 3 * 3600


def train_fraud_model(payments: DataFrame) -> PipelineModel:
    """Fit the model on labelled payments.

    All features have low cardinality, so payments are first aggregated into weighted rows by features and label. The
    optimiser then iterates over that small table instead of the individual payments.
    """
    features = _features()
    labelled = payments.select(
        *[value.alias(name) for name, value in features.items()],
        fraud_label().alias("label"),
    )
    weighted = labelled.dropna(subset="label").groupBy(*features, "label").count()
    # Add-one smoothing: one row of null features per class keeps the model defined when a class is missing.
    prior = payments.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "int(id) AS label", "1 AS count"
    )
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="count", regParam=0.001, maxIter=50, tol=1e-4, family="binomial"
        ),
    ]
    return Pipeline(stages=stages).fit(
        pin(weighted.unionByName(prior, allowMissingColumns=True))
    )


def with_fraud_score(payments: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a fraud ``score`` from 0 to 1 to batch or streaming payments. Existing fraud flags are ignored."""
    features = [value.alias(name) for name, value in _features().items()]
    scored = model.transform(payments.select(F.struct("*").alias("payment"), *features))
    return scored.select("payment.*", vector_to_array("probability")[1].alias("score"))


def _features() -> dict[str, Column]:
    seconds = F.coalesce(whole_number("epoch_seconds"), F.unix_seconds("msg_time"))
    return {
        "category": F.col("category"),
        "channel": F.col("channel"),
        "abroad": empty_as_null(F.col("country"))
        != empty_as_null(F.col("home_country")),
        "day_part": F.floor(
            F.pmod(seconds, F.lit(_SECONDS_PER_DAY)) / _SECONDS_PER_DAY_PART
        ).cast("string"),
        "amount_size": _log_bucket("amount", steps=4),
        "amount_missing": decimal_number("amount").isNull(),
        "distance_size": _log_bucket("km_from_home", steps=1),
    }


def _log_bucket(field: str, steps: int) -> Column:
    """Bucket a numeric string on a log scale, with ``steps`` buckets per unit. Nulls stay null; buckets are finite."""
    magnitude = F.abs(decimal_number(field))
    return (
        F.floor(F.log1p(F.when(magnitude > 1e9, 1e9).otherwise(magnitude)) * steps)
        / steps
    )
