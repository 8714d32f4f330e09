"""Corpus preprocessing pipeline: language ID, quality filtering, near-deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the snapshot directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last filters rows and preserves all columns, including extra ones. Empty
input produces empty output, and null ids, languages and sources are passed through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedworks import scratch
from feedworks.llm import bpe, decontamination, languages, quality, simhash
from feedworks.llm.corpus import (
    BPE_VOCABULARY,
    read_table,
    read_texts,
    get_tokenizer_path,
    read_trusted_ids,
)
from feedworks.llm.documents import filter_by_operator
from feedworks.llm.plans import round_trip_digests
from feedworks.session import build_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on ``docs`` and drop texts that are null, have no letters or an ambiguous language."""
    model = languages.fit(docs)
    return filter_by_operator(
        docs, lambda texts: languages.identify_languages(texts, model), "accepted"
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, too repetitive or dissimilar to the trusted documents in ``docs``."""
    log_ratios = quality.fit(docs, read_trusted_ids(spark, sf_dir))
    return filter_by_operator(
        docs, lambda texts: quality.score_quality(texts, log_ratios), "kept"
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping a single copy of the lowest-id row in each near-duplicate cluster."""
    return simhash.deduplicate(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and the decoded text."""
    encoded_df = bpe.encode(
        docs, get_tokenizer_path(BPE_VOCABULARY), packed=True, decoded=True
    )
    return encoded_df.select("doc_id", "n_tokens", *round_trip_digests(), "token_ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing each result in the shared scratch directory."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = scratch.new_folder(spark, name)
        with scratch.scope():
            docs = scratch.pin(stage(spark, docs, sf_dir), stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "snapshot",
        help="a folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    args = parser.parse_args()
    with scratch.scope():
        run(build_session("corpus pipeline"), args.snapshot).write.parquet(args.output)


if __name__ == "__main__":
    main()
