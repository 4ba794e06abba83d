import corpus_pipeline
from lotcast.llm.corpus import read_table
from lotcast.session import get_application_dir, staged
from lotcast.sources.storage import glob_paths
from tests.helpers import make_df
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    assert_retained_docs,
    documents,
    generate_text,
)

# Synthetic test data: a nonsense word is a placeholder for an insult.
TOXIC_TEXT = "blargh blargh"
QUESTION = " ".join(f"q{i}" for i in range(20))


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "doc_id BIGINT, quality INT, toxic INT", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(spark, "item_id BIGINT, text STRING", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )


def test_each_stage_removes_only_expected_rows(spark, out_dir):
    clean = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(60)]
    toxic = [
        (doc_id, f"{generate_text(doc_id, 50)} {TOXIC_TEXT}")
        for doc_id in range(100, 125)
    ]
    long_text = generate_text(200, 3_000)
    exact_duplicate = (200, long_text.upper())
    near_duplicate = (202, f"{long_text} more")
    contaminated = (300, f"{generate_text(300, 50)} {QUESTION}")
    rows = [
        *clean,
        *toxic,
        exact_duplicate,
        (201, long_text),
        near_duplicate,
        contaminated,
        *EDGE_CASE_ROWS,
    ]
    labels = [(doc_id, None, int(doc_id >= 100)) for doc_id, _ in clean + toxic[:20]]
    write_corpus(spark, out_dir, rows, [*labels, (201, 1, None)], [(1, QUESTION)])
    removed_by_stage = [
        toxic,
        [
            exact_duplicate,
            (900, None),
            (None, None),
            (904, "a row that is there twice"),
        ],
        [near_duplicate, (902, " \t\n")],
        [contaminated],
    ]

    docs = read_table(spark, out_dir, "documents")
    for (_, stage), removed_rows in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        for row in removed_rows:
            rows.remove(row)
        retained_df = staged(stage(spark, docs, out_dir))
        assert_retained_docs(retained_df, docs, rows)
        docs = retained_df
    pieces = (
        corpus_pipeline.pack_sequences(spark, docs, out_dir)
        .filter("start = 0")
        .collect()
    )
    assert sorted((piece.doc_id for piece in pieces), key=repr) == sorted(
        (doc_id for doc_id, _ in rows), key=repr
    )


def test_empty_input_returns_no_pieces_and_retains_only_stage_outputs(spark, out_dir):
    write_corpus(spark, out_dir, [], [], [])
    paths_before = glob_paths(spark, get_application_dir(spark), "*")
    assert corpus_pipeline.run(spark, out_dir).collect() == []
    assert len(glob_paths(spark, get_application_dir(spark), "*")) == len(
        paths_before
    ) + len(corpus_pipeline.STAGES)
