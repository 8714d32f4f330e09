"""Tests for each pipeline stage on a synthetic corpus and for each plan on a data snapshot."""

import hashlib

import pytest

import corpus_pipeline
from feedworks.llm import plans
from feedworks.scratch import pin
from tests.llm.corpora import SYLLABLES, documents, generate_text

PASSAGE = generate_text(900, 30)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 150, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 15)
]
RETAINED_EDGE_CASE_ROWS = [
    (None, generate_text(901, 150), None),
    (50, generate_text(902, 2000), "aa"),
]

# Rows that each filtering stage is expected to drop, in stage order.
DROPPED_ROWS_BY_STAGE = [
    [(100, None, "aa"), (101, "", None), (102, "123 456", "aa")],
    [
        (103, generate_text(903, 10), "aa"),
        (104, " $$$ ".join(generate_text(904, 300).split()), "aa"),
        (105, "ther" * 300_000, "aa"),
    ],
    [
        CLEAN_ROWS[0],
        (106, CLEAN_ROWS[1][1], "bb"),
        (107, CLEAN_ROWS[2][1].replace(" ", "  "), "cc"),
        (None, CLEAN_ROWS[3][1], "aa"),
    ],
    [(108, f"{generate_text(905)} {PASSAGE} {generate_text(906)}", "aa")],
]


@pytest.fixture
def corpus_folder(spark, tmp_path):
    rows = [
        *CLEAN_ROWS,
        *RETAINED_EDGE_CASE_ROWS,
        *(row for dropped_rows in DROPPED_ROWS_BY_STAGE for row in dropped_rows),
    ]
    docs = documents(
        spark,
        rows,
        ["score", "kept", "accepted", "row", "key", "fingerprint", "n_tokens", "a.b"],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(doc_id, 1, None) for doc_id in range(24)] + [
        (104, 0, 0),
        (None, 1, 0),
        (30, None, None),
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    benchmark_df = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_filter_stage_drops_expected_rows_and_preserves_columns(
    spark, corpus_folder
):
    docs = input_df = spark.read.parquet(f"{corpus_folder}/documents.parquet")
    for completed_stages, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = pin(stage(spark, docs, corpus_folder))
        expected = [
            *CLEAN_ROWS,
            *RETAINED_EDGE_CASE_ROWS,
            *(
                row
                for dropped_rows in DROPPED_ROWS_BY_STAGE[completed_stages:]
                for row in dropped_rows
            ),
        ]
        assert docs.dtypes == input_df.dtypes
        assert sorted(map(repr, map(tuple, docs.collect()))) == sorted(
            repr(row + ("extra",) * 8) for row in expected
        )


def test_full_pipeline_encodes_retained_documents(spark, corpus_folder):
    encoded_rows = corpus_pipeline.run(spark, corpus_folder).collect()
    assert {row.doc_id for row in encoded_rows} == {
        row[0] for row in CLEAN_ROWS + RETAINED_EDGE_CASE_ROWS
    }
    for row in encoded_rows:
        assert (
            len(row.token_ids) == 4 * row.n_tokens
            and hashlib.sha256(row.token_ids).hexdigest() == row.ids_sha256
        )


def test_each_stage_handles_empty_input(spark, corpus_folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), corpus_folder).isEmpty()


@pytest.mark.parametrize(
    ("plan", "columns", "usually"),
    [
        (
            plans.page_texts,
            "page_id url text n_chars",
            "n_chars > 0 AND NOT contains(text, '©')",
        ),
        (
            plans.near_duplicate_groups,
            "doc_id fingerprint component_id",
            "fingerprint RLIKE '^[0-9a-f]{16}$'",
        ),
        (plans.document_licenses, "doc_id licenses category", "category = 'none'"),
        (
            plans.quality_verdicts,
            "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed",
            "kept",
        ),
        (
            plans.document_token_counts,
            "doc_id n_bytes n_tokens over_limit",
            "n_tokens < n_bytes AND NOT over_limit",
        ),
        (
            plans.context_tree_scores,
            "doc_id held_out n_tokens n_known train_tokens base_score",
            "bits_per_byte < 3",
        ),
        (plans.perplexity_verdicts, "doc_id lang n_tokens", "kept"),
        (
            plans.bpe_round_trips,
            "doc_id n_tokens ids_sha256 decoded_sha256",
            "n_tokens > 0",
        ),
        (plans.benchmark_leaks, "doc_id contaminated n_items", "NOT contaminated"),
        (plans.document_languages, "doc_id held_out lang_pred score", "score > 0.9"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_plan_returns_one_row_per_input_row(
    side_by_side, data_dir, plan, columns, usually
):
    @side_by_side
    def check(spark, plan, columns, usually):
        snapshot_dir = data_dir / "sf0.001"
        columns = columns.split()
        input_df = spark.read.parquet(
            str(
                snapshot_dir
                / ("pages.parquet" if "url" in columns else "documents.parquet")
            )
        )
        result_df = pin(plan(spark, str(snapshot_dir)))
        assert result_df.columns[: len(columns)] == columns
        assert sorted(result_df.select(columns[0]).collect()) == sorted(
            input_df.select(columns[0]).collect()
        )
        assert result_df.filter(usually).count() > 0.7 * input_df.count()
