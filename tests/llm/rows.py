"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lotcast.llm.corpus import WORD_PATTERN

# Names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "identity",
        "text_key",
        "count",
        "words",
        "position",
        "label",
        "features",
        "grade",
        "severity",
        "digest",
    ),
    *(
        "fingerprint",
        "kept",
        "shard",
        "address",
        "ids",
        "start",
        "n_words",
        "hit_spans",
        "pii_spans",
        "host",
        "a.b c",
    ),
)


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from (id, text) tuples or bare texts numbered from 0, adding all ``CLASHING_COLUMNS``."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS}
    )


def assert_retained_docs(
    retained_df: DataFrame, docs_df: DataFrame, expected: list[tuple]
) -> None:
    """Assert that exactly the expected (id, text) rows remain, with the other columns of ``docs_df`` unchanged."""
    assert retained_df.dtypes == docs_df.dtypes
    extras = ("extra",) * len(CLASHING_COLUMNS)
    assert sorted(map(tuple, retained_df.collect()), key=repr) == sorted(
        ((*row, *extras) for row in expected), key=repr
    )


def generate_text(seed: int, length: int, vocab_size: int = 2_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(length))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, ascii_lower(text))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


VERY_LONG_TEXT = generate_text(1, 300_000)

# Nulls, blanks, non-ASCII text, duplicate rows, one id with two texts, and a text larger than a block.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "ÉCOLE Straße İstanbul \x00 한국어 😀 K"),
    (None, "a text without an id"),
    (None, None),
    (904, "a row that is there twice"),
    (904, "a row that is there twice"),
    (905, "one id with a first text"),
    (905, "and the same id with another"),
    (906, VERY_LONG_TEXT),
]


def make_vector_df(spark, rows, element_type: pa.DataType) -> DataFrame:
    """Build a DataFrame from (id, vector) tuples or bare vectors numbered from 0, adding all clashing columns."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids, vectors = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "vector": pa.array(vectors, pa.list_(element_type)),
        }
    )
    clashing_columns = (
        *CLASHING_COLUMNS,
        "cluster",
        "distance",
        "draw",
        "whitened",
        "totals",
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in clashing_columns}
    )
