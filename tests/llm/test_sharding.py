from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, xxhash64

from lotcast.llm.jobs import document_shards
from lotcast.llm.sharding import (
    ID_BYTES,
    assign_shards,
    build_directory,
    compute_document_bytes,
    write_shards,
)
from lotcast.session import get_parallelism
from tests.helpers import get_executed_plan
from tests.llm.rows import EDGE_CASE_ROWS, documents, generate_text


def size(text) -> int:
    return len((text or "").encode()) + ID_BYTES


def reference_shards(rows, max_bytes, prefix="1"):
    if sum(size(row.text) for row in rows) <= max_bytes or len(rows) == 1:
        return {row.doc_id: prefix for row in rows}
    buckets = [
        [row for row in rows if row.hash >> 64 - len(prefix) & 1 == bit]
        for bit in (0, 1)
    ]
    return reference_shards(buckets[0], max_bytes, f"{prefix}0") | reference_shards(
        buckets[1], max_bytes, f"{prefix}1"
    )


def test_only_oversized_buckets_split(spark):
    docs = documents(
        spark, [generate_text(i, 400 if i % 9 == 0 else 10) for i in range(400)]
    )
    directory = build_directory(docs, 2_000)
    assigned_df = assign_shards(docs, directory)
    rows = assigned_df.withColumn("hash", xxhash64("doc_id", "text")).collect()
    assert {row.doc_id: row.shard for row in rows} == reference_shards(rows, 2_000)
    assert (
        len(rows) == 400
        and len(directory.levels) > 1
        and "Python" not in get_executed_plan(assigned_df)
    )


def test_adding_documents_only_splits_existing_shards(spark):
    texts = [generate_text(i, 20) for i in range(300)]
    before, after = (
        dict(
            assign_shards(docs, build_directory(docs, 2_500))
            .select("doc_id", "shard")
            .collect()
        )
        for docs in (documents(spark, texts[:200]), documents(spark, texts))
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert len(set(after.values())) > len(set(before.values()))


def test_edge_case_and_duplicate_rows_round_trip_within_shard_size_limit(
    spark, out_dir
):
    rows = [*EDGE_CASE_ROWS, *[(7, "the very same row")] * 300]
    written_rows = write_shards(documents(spark, rows), out_dir, 500).collect()
    assert sorted((row[:2] for row in written_rows), key=repr) == sorted(rows, key=repr)
    assert {(row.address, row.row) for row in written_rows} == {("extra", "extra")}
    sizes_by_shard = defaultdict(list)
    for row in written_rows:
        sizes_by_shard[row.shard].append(size(row.text))
    assert all(
        sum(sizes) <= 500 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert len(list(Path(out_dir).rglob("*.parquet"))) == len(sizes_by_shard)


def test_write_tasks_scale_with_corpus_size_without_skew(spark, out_dir):
    docs = documents(spark, [generate_text(i, 20) for i in range(4_000)])
    written_df = write_shards(docs, out_dir, max_bytes=5_000, bytes_per_writer=20_000)
    task_id = regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    task_bytes = [
        row[1]
        for row in written_df.groupBy(task_id)
        .agg(F.sum(compute_document_bytes()))
        .collect()
    ]
    assert (
        written_df.count() == 4_000
        and len(task_bytes) > 2 * get_parallelism(spark)
        and max(task_bytes) < 30_000
    )


def test_empty_input_produces_no_shards(spark, out_dir):
    assert write_shards(documents(spark, []), out_dir).collect() == []


def test_job_splits_shards_to_fit_max_bytes(spark, tiny_dir):
    assignments = document_shards(spark, tiny_dir, max_bytes=30_000).collect()
    input_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    docs = input_df.withColumn("hash", xxhash64("doc_id", "text")).collect()
    assert {row.doc_id: row.n_bytes for row in assignments} == {
        doc.doc_id: size(doc.text) for doc in docs
    }
    assert {row.doc_id: row.shard for row in assignments} == reference_shards(
        docs, 30_000
    )
    assert len({row.shard for row in assignments}) > 10
