"""Query plans that run each operator over a full snapshot table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import (
    bpe,
    context_trees,
    decontamination,
    extraction,
    languages,
    licenses,
    perplexity,
    quality,
    simhash,
    token_counts,
    unigrams,
)
from feedworks.llm.corpus import (
    BPE_VOCABULARY,
    SENTENCEPIECE_MODEL,
    read_table,
    read_texts,
    get_tokenizer_path,
    read_trusted_ids,
)
from feedworks.llm.documents import document_key

CONTEXT_TOKENS = 4096


def page_texts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extraction.extract_main_text(read_texts(spark, snapshot, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def near_duplicate_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(
        read_texts(spark, snapshot), shingle_words=3, max_distance=2
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def document_licenses(spark: SparkSession, snapshot: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.detect_licenses(read_texts(spark, snapshot)).select(
        "doc_id", "licenses", "category", "license_sentences"
    )


def quality_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute quality metrics and flag the documents that pass the heuristic checks and resemble trusted text."""
    docs = read_texts(spark, snapshot)
    scored = quality.score_quality(
        docs, quality.fit(docs, read_trusted_ids(spark, snapshot))
    )
    return scored.select("doc_id", *quality.MEASURES, "base_failed", "kept", "score")


def document_token_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window."""
    counts = token_counts.count_tokens(
        read_texts(spark, snapshot), get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def context_tree_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Score each document with context-tree weighting and a unigram baseline, holding out one of seven folds."""
    docs = read_texts(spark, snapshot)
    held_out = _in_fold(2, of=7)
    baseline = unigrams.score_texts(docs, ~held_out).withColumn(
        "document", document_key()
    )
    scores = context_trees.score_texts(docs, ~held_out).groupBy(
        document_key().alias("document")
    )
    scores = scores.agg(
        F.min("log10_probability").alias("score"),
        F.max("bits_per_byte").alias("bits_per_byte"),
    )
    return baseline.join(scores, "document").select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens"),
        *(F.col("log10_probability").alias("base_score"), "score", "bits_per_byte"),
    )


def perplexity_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify documents by perplexity under a Kneser-Ney model of trusted text, using per-language thresholds."""
    return perplexity.classify(
        read_texts(spark, snapshot), read_trusted_ids(spark, snapshot)
    ).drop("text_hash")


def bpe_round_trips(spark: SparkSession, snapshot: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    encoded = bpe.encode(
        read_texts(spark, snapshot),
        get_tokenizer_path(BPE_VOCABULARY),
        packed=True,
        decoded=True,
    )
    return encoded.select("doc_id", "n_tokens", *round_trip_digests())


def benchmark_leaks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    docs = read_texts(spark, snapshot)
    matches = decontamination.find_matches(
        docs, read_table(spark, snapshot, "benchmark")
    )
    return decontamination.flag_documents(docs, matches).drop("text_hash")


def document_languages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read_texts(spark, snapshot)
    held_out = _in_fold(1, of=3)
    predictions = languages.identify_languages(
        docs, languages.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def round_trip_digests() -> list[Column]:
    """Return the SHA-256 digests of packed ``token_ids`` and of the ``decoded`` text."""
    return [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
