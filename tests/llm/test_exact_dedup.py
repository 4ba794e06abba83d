import hashlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from lotcast.llm import joins
from lotcast.llm.cuckoo import CuckooFilter, DigestShard
from lotcast.llm.digest_index import DigestIndex
from lotcast.llm.exact_dedup import (
    compute_digests,
    drop_exact_duplicates,
    drop_indexed_duplicates,
    find_exact_duplicates,
)
from lotcast.llm.jobs import exact_duplicate_groups
from tests.helpers import read_input_rows
from tests.llm.rows import EDGE_CASE_ROWS, assert_retained_docs, documents, ascii_lower


def digest(value) -> bytes:
    return hashlib.sha256(str(value).encode()).digest()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 1, 2, -1]), st.integers(0, 60)), max_size=200
    )
)
def test_shard_has_no_false_negatives(changes):
    shard, ref_counts = DigestShard(CuckooFilter.empty(2), {}), Counter()
    for delta, value in changes:
        if delta > 0:
            assert (
                shard.insert(digest(value), delta)
                or ref_counts[digest(value)] + delta == 1
            )
        else:
            shard.delete(digest(value))
        ref_counts += Counter({digest(value): delta})
    assert shard.copies == ref_counts and all(
        key in shard.members for key in ref_counts
    )
    assert sum(map(bool, shard.members.slots)) == len(ref_counts)


def test_filter_resizes_only_when_full_and_has_low_false_positive_rate():
    shard = DigestShard(CuckooFilter.empty(), {})
    for value in range(14_000):
        shard.insert(digest(value))
    assert len(shard.members.slots) == 16_384
    assert sum(digest(-value) in shard.members for value in range(1, 20_000)) <= 10


def test_false_positive_is_stored_and_survives_deletion_of_colliding_key():
    key = bytes(31) + b"a"
    colliding_key = bytes(31) + b"b"
    shard = DigestShard(CuckooFilter.empty(), {})
    assert (shard.insert(key), shard.insert(colliding_key)) == (False, True)
    shard.delete(key)
    shard.delete(key)
    assert colliding_key in shard.members


def test_index_tracks_inserts_and_deletes_across_resharding(spark):
    first_df = documents(spark, ["a", "A", "b", None])
    second_df = documents(spark, [f"text {n}" for n in range(100)])
    initial_index = DigestIndex.empty(spark, keys_per_shard=5).insert(
        compute_digests(first_df)
    )
    updated_index = initial_index.insert(compute_digests(second_df)).delete(
        compute_digests(documents(spark, ["a", "b", "never there"]))
    )
    assert updated_index.shard_count > initial_index.shard_count

    indexed_df = documents(spark, ["A", None]).union(second_df)
    incoming_df = documents(spark, ["a", "b", "TEXT 7", "", (4, "new"), (4, "new")])
    assert_retained_docs(
        drop_indexed_duplicates(
            incoming_df, updated_index, indexed_df, compute_digests(indexed_df)
        ),
        incoming_df,
        [(1, "b"), (4, "new"), (4, "new")],
    )
    probe_df = compute_digests(documents(spark, ["b"]))
    assert (
        initial_index.probe(probe_df).count(),
        updated_index.probe(probe_df).count(),
    ) == (1, 0)


def test_ignores_only_ascii_case_and_keeps_highest_id(spark):
    docs_df = documents(spark, ["Été", "ÉTé", "été", "été ", None, "", (None, "Été")])
    actual = {
        row.doc_id: (row.keep_id, row.group_size, row.kept)
        for row in find_exact_duplicates(docs_df).collect()
    }
    duplicates = {
        0: (1, 3, False),
        1: (1, 3, True),
        None: (1, 3, False),
        4: (5, 2, False),
        5: (5, 2, True),
    }
    assert actual == duplicates | {2: (2, 1, True), 3: (3, 1, True)}


def test_handles_edge_case_rows_and_skew_without_broadcast(
    spark, monkeypatch, session_settings
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "LARGEST_GROUPS", 1)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = documents(spark, ["the same"] * 500 + EDGE_CASE_ROWS)
    expected = {*EDGE_CASE_ROWS, (499, "the same")} - {(900, None), (None, None)}
    assert_retained_docs(drop_exact_duplicates(docs_df), docs_df, list(expected))
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_grouping_by_text(spark, sample_dir):
    groups = defaultdict(list)
    for doc in read_input_rows(sample_dir, "documents"):
        groups[ascii_lower(doc["text"])].append(doc["doc_id"])
    expected = [
        (i, max(ids), len(ids), i == max(ids), digest(text).hex())
        for text, ids in groups.items()
        for i in ids
    ]
    assert sorted(
        map(tuple, exact_duplicate_groups(spark, sample_dir).collect())
    ) == sorted(expected)
