"""Inputs to the corpus plans: snapshot tables and tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import storage
from feedworks.operators.sizing import fills_all_cores

BPE_VOCABULARY = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, snapshot: str, table_name: str) -> DataFrame:
    return spark.read.parquet(storage.join(snapshot, f"{table_name}.parquet"))


def read_texts(
    spark: SparkSession, snapshot: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table of texts, repartitioning a single small file that would otherwise be processed by one task."""
    df = read_table(spark, snapshot, table_name)
    if fills_all_cores(df) or len(df.inputFiles()) > 1:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def read_trusted_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the ``doc_id`` of each document marked as high quality and not flagged as toxic in ``labels``."""
    labels = read_table(spark, snapshot, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
