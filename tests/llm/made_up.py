"""Synthetic documents, labels and embeddings for the tests."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
FOOTER = "This made-up footer is long enough to be dropped as a repeat."

# Covers unusual whitespace, Unicode-only case folding, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        "\t\v\f\r \n\n",
        "one",
        "One  TWO",
        "one two three",
        "one two three four",
    ),
    "İstanbul ΟΔΟΣ STRASSE ẞ ǅ É é ́ ÷ ×. K",
    "a  b  c\u0085 d\u001c e　\n f  g\x00 h\x7f i",
    "it's I'M we'LL 'tis '' 's 1,234.56 a.b,c..d,,e. ,",
    "<|endoftext|>x  <|endoftext|> <|ENDOFTEXT|><|startoftext|>.<|endoftext|",
    "日本語のテキスト 😀😀 👩‍👩‍👧 한국어 \U0010ffff",
    "CC BY cc-by cc by by; GNU Lesser General\nPublic   License. All rights, reserved! ccby é cc by",
    "a" * 20_001,
    "ab " * 3 + " " * 70 + "\n\n\n end \n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id node key hash rank cell own point tie count copies target rate score labels spans shard slot n_tokens n_lines"
    " n_links fingerprint component_id _row_key _lost _LINES _fields _digest _count _mix _source _place"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ter", "on", "sa", "ré", "du", "vin", "ep")
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def generate_low_quality_text(seed: int) -> str:
    text = generate_prose(seed, 60)
    return (text.upper().replace(" ", "!! "), text.replace(" ", "### "), "spam " * 80)[
        seed % 3
    ]


def documents() -> list[tuple]:
    """Generate shuffled document rows, skewed towards one source, with non-contiguous IDs starting below zero."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:6], generate_prose(1, 120_000)]
    texts += [generate_prose(seed, 40 + seed) for seed in range(100, 220)]
    texts += [generate_prose(2, 400) + " extra" * extra for extra in range(8)] + [
        generate_prose(3, 90)
    ] * 6
    texts += [
        f"{generate_prose(seed, 30)}\n{FOOTER}\n  {FOOTER.upper()}\r"
        for seed in range(6)
    ] + [FOOTER]
    texts += [generate_low_quality_text(seed) for seed in range(60)]
    random.Random(0).shuffle(texts)
    sources = ("hot", "a", "hot", "B", "hot", "é", None, "z")
    rows = [
        (n * n * 3 - 50, text, "xx", sources[n % 8], text and len(text) or 0)
        for n, text in enumerate(texts)
    ]
    return random.Random(1).sample(rows, len(rows))


def embeddings() -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, 12)) * np.linspace(2, 0.3, 12)
    vectors = [
        (centroids[n % 8] + rng.normal(size=12) * 0.3).tolist() for n in range(240)
    ]
    vectors += [vectors[0]] * 9 + [
        None,
        [],
        [0.0] * 12,
        [1.0, 2.0],
        [1.0, 2.1],
        [2.0, 4.0],
    ] * 4
    vectors += [
        [invalid_value] + vectors[0][1:]
        for invalid_value in (None, math.nan, math.inf)
        for _ in range(4)
    ]
    return [
        (1000 - 3 * n, vector, (0, 1, 0, None, 0)[n % 5])
        for n, vector in enumerate(vectors)
    ]


def write_tables(folder: Path, *, empty: bool = False) -> str:
    docs = documents()
    low_quality_texts = {generate_low_quality_text(seed) for seed in range(60)}
    labels = [
        (doc_id, int(text not in low_quality_texts), 0)
        for doc_id, text, *_ in docs[:-20]
    ]
    tables = {
        "documents": (docs, DOCUMENT_SCHEMA),
        "labels": (
            [*labels, (docs[-1][0], None, None), (10**9, 1, 0)],
            "doc_id bigint, quality int, toxic int",
        ),
        "embeddings": (embeddings(), EMBEDDING_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            create_arrow_table([] if empty else rows, schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def create_df_with_conflicting_columns(
    spark, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return create_dataframe(spark, rows, schema).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, *overwritten_cols: str
) -> None:
    preserved_cols = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in overwritten_cols
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert set(result_df.select(preserved_cols).first()) == {"mine"}
