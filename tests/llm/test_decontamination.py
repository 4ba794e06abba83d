import hashlib
from collections import defaultdict

import pytest

from lotcast.llm.decontamination import decontaminate, find_contamination
from lotcast.llm.jobs import benchmark_contamination
from tests.helpers import get_executed_plan, make_df, read_input_rows, written_plans
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    alphanumeric_words,
    assert_retained_docs,
    documents,
    generate_text,
)

QUESTION_WORDS = [f"q{i}" for i in range(15)]
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, "Short, item!"),
    (9, "short item"),
    (None, "no id"),
    (3, None),
    (4, "..."),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id BIGINT, text STRING", items)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 40])
def test_matches_ngrams_and_short_items_and_applies_threshold(
    spark, max_broadcast_bytes
):
    cases = {
        "É "
        + "-".join(QUESTION_WORDS[1:]).upper()
        + " short\nITEM": (17, 16, ["10", "9"], True),
        " ".join(QUESTION_WORDS[:12]): (12, 0, [], False),
        f"{generate_text(0, 38)} short item": (40, 2, ["9"], True),
        f"{generate_text(0, 39)} short item": (41, 2, ["9"], False),
        "no id, but short": (4, 2, [], True),
        "item": (1, 0, [], False),
        None: (0, 0, [], False),
    }
    result_df = find_contamination(
        documents(spark, cases),
        make_benchmark_df(spark),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert {
        row.text: (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in result_df.collect()
    } == cases


def test_oversized_benchmark_matches_broadcast_result_without_staging_text(spark):
    items_df = make_benchmark_df(
        spark, [(i, " ".join(QUESTION_WORDS[i : i + 4])) for i in range(12)]
    )
    overlapping = (907, f"{VERY_LONG_TEXT} {' '.join(QUESTION_WORDS)}")
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            overlapping,
            overlapping,
            *((None, item.text) for item in items_df.collect()),
        ],
    )
    docs_df = docs_df.selectExpr("*", "'extra' AS item_ids")
    broadcast_df, joined_df = (
        find_contamination(docs_df, items_df, max_broadcast_bytes=limit)
        for limit in (1 << 20, 70)
    )
    aligned_df = joined_df.select([f"`{name}`" for name in broadcast_df.columns])
    assert sorted(aligned_df.collect(), key=repr) == sorted(
        broadcast_df.collect(), key=repr
    )
    assert [
        (len(row.hit_spans), row.n_hit)
        for row in joined_df.filter("doc_id = 907").collect()
    ] == [(1, 15)] * 2
    assert spark.read.parquet(*joined_df.inputFiles()).columns == [
        "digest",
        "hit_spans",
        "item_ids",
    ]


def test_oversized_benchmark_scans_corpus_twice(spark, sample_dir):
    docs_df, items_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    with written_plans() as plans:
        joined_df = find_contamination(docs_df, items_df, max_broadcast_bytes=300)
    assert (
        "".join([*plans, get_executed_plan(joined_df)]).count("documents.parquet") == 2
    )
    broadcast_df = find_contamination(docs_df, items_df)
    assert sorted(joined_df.select(*broadcast_df.columns).collect()) == sorted(
        broadcast_df.collect()
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 40])
def test_hash_collision_is_not_a_match(spark, max_broadcast_bytes):
    # A Thue-Morse word and its complement have the same polynomial hash modulo 2**64.
    word, complement = (
        "".join(letters[i.bit_count() % 2] for i in range(2_048))
        for letters in ("ab", "ba")
    )
    docs_df = documents(spark, [word, complement])
    items_df = make_benchmark_df(spark, [(1, word)])
    result_df = find_contamination(
        docs_df, items_df, max_broadcast_bytes=max_broadcast_bytes
    )
    assert [row.n_hit for row in result_df.orderBy("doc_id").collect()] == [1, 0]


def test_drops_contaminated_rows_and_optionally_removes_spans(spark):
    below_threshold_row = (907, f"😀 {VERY_LONG_TEXT} (Short item) end")
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            below_threshold_row,
            (None, "short item"),
            (1, "no id"),
            (1, "no id"),
        ],
    )
    assert_retained_docs(
        decontaminate(docs_df, make_benchmark_df(spark)),
        docs_df,
        [*EDGE_CASE_ROWS, below_threshold_row],
    )
    cleaned_df = decontaminate(docs_df, make_benchmark_df(spark), cut_spans=True)
    assert_retained_docs(
        cleaned_df, docs_df, [*EDGE_CASE_ROWS, (907, f"😀 {VERY_LONG_TEXT} () end")]
    )


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert (
        decontaminate(
            documents(spark, ["short item"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_job_matches_brute_force(spark, sample_dir):
    ngram_index, expected = defaultdict(set), []
    for item in read_input_rows(sample_dir, "benchmark"):
        words = alphanumeric_words(item["text"])
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(str(item["item_id"]))
    ngram_sizes = set(map(len, ngram_index))
    for doc in read_input_rows(sample_dir, "documents"):
        words = alphanumeric_words(doc["text"])
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                20 * len(hit_positions) >= max(len(words), 1),
            )
        )
    assert sorted(
        map(tuple, benchmark_contamination(spark, sample_dir).collect())
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
