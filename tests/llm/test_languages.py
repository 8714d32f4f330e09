"""Tests for language identification on held-out texts in synthetic languages."""

import random
from itertools import combinations

import pytest

from feedworks.llm import languages
from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, generate_text
from tests.support import to_row_multiset, rows


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(20)
    ]
    invalid_rows = [(99, None, "dd"), (99, "123", "dd"), (None, "text", None)]
    return languages.fit(documents(spark, training_rows + invalid_rows, ["bits"]))


@pytest.mark.parametrize(
    ("count", "least_distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(
    count, least_distance
):
    codewords = languages.generate_codewords(count)
    assert (
        min((left != right).sum() for left, right in combinations(codewords, 2))
        >= least_distance
    )
    assert (abs(codewords.sum(axis=0)) < count).all()


def test_identifies_held_out_texts_regardless_of_case(spark, model):
    samples = [
        (generate_text(100 + i, 8, lang), lang) for lang in SYLLABLES for i in range(20)
    ]
    docs = documents(
        spark,
        [
            (0, convert_case(text), lang)
            for text, lang in samples
            for convert_case in (str, str.upper)
        ],
    )
    assert (
        languages.identify_languages(docs, model)
        .filter("lang_pred != lang OR NOT accepted OR score < 0.9")
        .isEmpty()
    )


def test_model_with_many_languages_tolerates_inverted_classifiers(spark):
    def generate_sample(lang, seed):
        letters = random.Random(lang).sample("abcdefghijklmnopqrstuvwxyz", 9)
        return "".join(random.Random(seed).choices([*letters, " "], k=200))

    lang_codes = [f"l{i}" for i in range(12)]
    model = languages.fit(
        documents(
            spark,
            [
                (0, generate_sample(lang, seed), lang)
                for lang in lang_codes
                for seed in range(10)
            ],
        )
    )
    model.weights[:3] *= -1
    held_out_df = documents(
        spark,
        [
            (0, generate_sample(lang, seed), lang)
            for lang in lang_codes
            for seed in range(10, 15)
        ],
    )
    assert (
        languages.identify_languages(held_out_df, model)
        .filter("lang_pred != lang")
        .isEmpty()
    )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == list(SYLLABLES)
    docs = documents(spark, [*edge_case_rows(), (1, "Ж")], ["score", "lang_pred"])
    predictions = languages.identify_languages(docs, model).collect()
    assert (
        len(predictions) == docs.count()
        and languages.identify_languages(docs.limit(0), model).isEmpty()
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES) == has_letter and (
            0 < row.score <= 1
        ) == has_letter
        assert row.accepted == (has_letter and not row.ambiguous)


def test_tie_is_flagged_ambiguous_and_resolves_to_first_language(spark, model):
    result_df = languages.identify_languages(
        documents(spark, [(1, "text")]), model._replace(weights=model.weights * 0)
    )
    assert rows(
        result_df.select("lang_pred", "score", "ambiguous", "accepted")
    ) == to_row_multiset(("aa", 1 / 3, True, False))


@pytest.mark.parametrize(
    ("lang", "expected"), [("aa", ("aa", 1.0, True)), (None, ("und", 0.0, True))]
)
def test_handles_single_language_or_unlabelled_training_data(spark, lang, expected):
    docs = documents(spark, [(1, "some text", lang), (2, "...", lang)])
    result_df = languages.identify_languages(docs, languages.fit(docs)).select(
        "lang_pred", "score", "accepted"
    )
    assert rows(result_df) == to_row_multiset(expected, ("und", 0.0, False))
