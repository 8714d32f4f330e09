"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import pytest

from feedworks.llm import decontamination
from tests.llm.corpora import LONG_TEXT, documents, edge_case_rows, generate_text
from tests.support import to_row_multiset, get_physical_plan, rows

TEMPLATE = "{0} walks {2} {4} to the old mill, while {1} rides {3} {4} to it. How much farther does {5} go than {6}?"
QUESTION = TEMPLATE.format("Anna", "Boris", 3, 12, "miles", "Boris", "Anna")
SHORT_ITEM = "which river feeds the lake"
PASSAGE = generate_text(900, 40)
UNSPACED_TEMPLATE = "小船顺流航行{0}分钟到达码头，返回时用了{1}分钟，求水流的速度。"
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (2, SHORT_ITEM),
    (None, PASSAGE),
    (4, None),
    (5, ""),
    (6, "2+2"),
    (7, "th"),
]
BENCHMARK += [(8, UNSPACED_TEMPLATE.format(20, 30))]

CONTAMINATED_CASES = {
    "verbatim": (f"{generate_text(1)} {QUESTION} {generate_text(2)}", 1, False),
    "upper case": (QUESTION.upper(), 1, False),
    "every word capitalised": (QUESTION.title(), 1, False),
    "headline": ("Which River Feeds the Lake?", 2, False),
    "short item as a sentence": (
        f"{generate_text(4)}. {SHORT_ITEM.capitalize()}?",
        2,
        False,
    ),
    "capitalised, new numbers": (
        TEMPLATE.format("Anna", "Boris", 5, 8, "km", "Boris", "Anna").title(),
        1,
        True,
    ),
    "no spaces": (f"例题{UNSPACED_TEMPLATE.format(20, 30)}答案如下", 8, False),
    "no spaces, new numbers": (UNSPACED_TEMPLATE.format(15, 45), 8, True),
    "lower case, other spacing": (
        QUESTION.lower().replace(",", "").replace(" ", "\n "),
        1,
        False,
    ),
    "new values": (
        TEMPLATE.format("Chen", "Dara", "seven", "1,250.5", "km", "Dara", "Chen"),
        1,
        True,
    ),
    "twice": (
        f"{QUESTION} {TEMPLATE.format('Eve', 'Finn', 1, 2, 'feet', 'Finn', 'Eve')}",
        1,
        True,
    ),
    "short item": (f"So, {SHORT_ITEM}?", 2, False),
    "part of a passage": (" ".join(PASSAGE.split()[10:24]), None, False),
    "across two stretches": (f"{generate_text(3, 500)} {QUESTION}", 1, False),
    "at the end of a long text": (f"{LONG_TEXT} {PASSAGE}", None, False),
}
CLEAN_CASES = {
    "inconsistent slots": TEMPLATE.format("Chen", "Dara", 4, 5, "km", "Eve", "Finn"),
    "two names made one": TEMPLATE.format("Chen", "Chen", 4, 5, "km", "Chen", "Chen"),
    "a few shared words": " ".join(PASSAGE.split()[10:19]),
    "another headline": "Which Valley Holds the Snow?",
    "a few shared ideographs": "大船顺流航行10分钟到达对岸，乘客陆续下船。",
    "only slots": "2 + 2 Anna Boris 3 miles 12 miles Boris Anna",
}


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK, "item_id long, text string")


@pytest.mark.parametrize("broadcast_windows", [10**6, 0])
def test_flags_contaminated_documents_without_false_positives(
    spark, benchmark, broadcast_windows
):
    texts = [*(case[0] for case in CONTAMINATED_CASES.values()), *CLEAN_CASES.values()]
    docs = documents(
        spark, enumerate(texts), ["window", "values", "template", "document", "item_id"]
    )
    matches_df = decontamination.find_matches(
        docs, benchmark, broadcast_windows=broadcast_windows
    )
    flags_df = decontamination.flag_documents(docs, matches_df).select(
        "doc_id", "contaminated", "item_id", "reparameterised"
    )
    expected = [
        (doc_id, True, *case[1:])
        for doc_id, case in enumerate(CONTAMINATED_CASES.values())
    ]
    assert rows(flags_df) == to_row_multiset(
        *expected,
        *[
            (doc_id, False, None, None)
            for doc_id in range(len(CONTAMINATED_CASES), len(texts))
        ],
    )
    assert "Python" not in get_physical_plan(flags_df)
    span_df = matches_df.filter("doc_id = 0").select(
        "first_token", "last_token", "coverage"
    )
    assert rows(span_df) == to_row_multiset((80, 80 + len(QUESTION.split()) - 1, 1.0))


def test_items_with_many_template_slots_match_with_full_coverage(spark, at_any_size):
    numbers = "12, 15, 7, 22, 31, 9, 18, 44, 5, 27, 13"
    other_numbers = "3, 8, 61, 2, 40, 17, 6, 90, 11, 25, 4"
    median_template = "What is the median of {}?"
    # No window of this template contains four literal words.
    conversion_template = "Convert {} km {} m to miles, {} kg {} g to pounds, {} hours {} minutes to seconds."
    queue_template = "Who is last in line: {}?"
    items = [
        median_template.format(numbers),
        conversion_template.format(*range(6)),
        f"Add {numbers[::-1]}",
        "What is 17 * 23?",
    ]
    items.append(
        queue_template.format("Anna, Boris, Chen, Dara, Eve, Finn, Gus, Hana, Ivo")
    )
    contaminated_cases = [
        (items[0], 0, 16, False),
        (
            f"{generate_text(1, 505)} {median_template.format(other_numbers)} {other_numbers}",
            0,
            16,
            True,
        ),
        (items[1].upper(), 1, 19, False),
        (
            conversion_template.format(*range(10, 16)).replace("miles", "yards"),
            1,
            19,
            True,
        ),
        (f"{other_numbers} {items[2]} {other_numbers}", 2, 12, False),
        (f"{generate_text(2)} {items[3]}", 3, 4, False),
        (
            queue_template.format("Jon, Kai, Lea, Mo, Nia, Olu, Pia, Raj, Sam"),
            4,
            14,
            True,
        ),
    ]
    clean_texts = [
        f"{other_numbers} " * 5,
        numbers,
        f"Add {other_numbers}",
        "What is 18 * 24?",
        f"the median of {other_numbers}",
    ]
    clean_texts.append(
        f"{median_template.format('1, 2, 3, 4')} Unrelated scores: {other_numbers}"
    )
    clean_texts.append(
        queue_template.format("Jon, Jon, Jon, Jon, Kai, Kai, Kai, Kai, Kai")
    )
    docs = documents(
        spark, enumerate([*(case[0] for case in contaminated_cases), *clean_texts])
    )
    matches_df = decontamination.find_matches(
        docs, spark.createDataFrame(enumerate(items), "item_id long, text string")
    )
    result_df = matches_df.select(
        "doc_id", "item_id", "matched_tokens", "reparameterised", "coverage"
    )
    assert rows(result_df) == to_row_multiset(
        *[(doc_id, *case[1:], 1.0) for doc_id, case in enumerate(contaminated_cases)]
    )


def test_decontaminate_drops_only_contaminated_rows(spark, benchmark):
    contaminated_rows = [
        (-1, QUESTION, "aa"),
        (None, QUESTION, None),
        (5, PASSAGE, "aa"),
        (5, PASSAGE, "aa"),
    ]
    docs = documents(
        spark, [*edge_case_rows(), *contaminated_rows], ["key", "text_hash"]
    )
    clean_df = decontamination.decontaminate(docs, benchmark)
    assert rows(clean_df) == to_row_multiset(
        *[(*row, "extra", "extra") for row in edge_case_rows()]
    )


def test_decontaminate_handles_empty_inputs(spark, benchmark):
    docs = documents(spark, [(1, QUESTION)])
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == 1
    assert decontamination.decontaminate(docs.limit(0), benchmark).isEmpty()
