"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch ei un ge ver ü ach keit zu ß".split(),
    "cc": "é eau ou que oi ment ç ai eux è".split(),
}

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "  leading and   trailing  ",
    "no\N{NO-BREAK SPACE}break\x1cspace\x85here\x00nul",
    "ÉCOLE İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} 日本語のテキスト 👩‍👩‍👧 ١٢٣",
    "1234 #*$%&|<> ... !!!",
    "line\nline\n\n \nline\r\nline",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> it's I'LL",
    "a \N{LOWER ONE EIGHTH BLOCK} b\N{LOWER ONE EIGHTH BLOCK} c",
    "x" * 3000,
]

# Exceeds the chunk size used for text processing.
LONG_TEXT = " ".join(f"word{i % 977}" for i in range(150_000))


def generate_text(seed: int, num_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    rows = [
        (first_id + i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
    ]
    duplicate_id_rows = [
        (-1, generate_text(-1), "aa"),
        (-1, generate_text(-1), "aa"),
        (-1, generate_text(777), "aa"),
    ]
    return [
        *rows,
        *duplicate_id_rows,
        (None, generate_text(778), "aa"),
        (None, None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_cols: Iterable[str] = ()
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` tuples, adding ``extra_cols`` to test name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .repartition(2)
        .withColumns({name: F.lit("extra") for name in extra_cols})
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
