import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotcast.llm.jobs import packed_pieces
from lotcast.llm.pack_plan import Placement, plan_packs
from lotcast.llm.packing import assemble_sequences, pack
from lotcast.llm.tokens import Encoder, get_default_tokenizer_path, tokenize
from tests.helpers import read_input_rows
from tests.llm.rows import EDGE_CASE_ROWS, documents, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c'.a9é \u0085 　한😀",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(get_default_tokenizer_path()).read_text(encoding="utf-8"), 0)


def decoded(ids) -> list[int]:
    return np.frombuffer(ids, "<u2").tolist()


def check_sequence_lengths(pieces, capacity) -> dict[int, int]:
    """Assert that pieces are contiguous and fit the capacity, and return the token count per sequence."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return sequence_lengths


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=10).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert list(map(decoded, encoder.encode(pa.array(texts)).to_pylist())) == list(
        map(ids_of, texts)
    )


def test_other_tokenizers_encode_without_chunking():
    tokenizer_path = Path(get_default_tokenizer_path()).with_name("word_bpe_49k.json")
    (ids,) = (
        Encoder(tokenizer_path.read_text(encoding="utf-8"), 70_000)
        .encode(pa.array(["Two  WORDS"]))
        .to_pylist()
    )
    expected = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode("Two  WORDS", add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(ids, "<u4").tolist() == [*expected, 70_000]


def test_plan_assigns_pieces_to_shortest_pack_first():
    assert plan_packs({7: 2, 5: 1, 3: 2}, capacity=10, max_padding=1) == [
        Placement(
            piece_length=7,
            first_rank=0,
            count=2,
            skip=0,
            length=7,
            first_sequence=0,
            offset=0,
        ),
        Placement(
            piece_length=5,
            first_rank=0,
            count=1,
            skip=0,
            length=5,
            first_sequence=2,
            offset=0,
        ),
        Placement(
            piece_length=3,
            first_rank=0,
            count=1,
            skip=0,
            length=3,
            first_sequence=2,
            offset=5,
        ),
        Placement(
            piece_length=3,
            first_rank=1,
            count=1,
            skip=0,
            length=3,
            first_sequence=0,
            offset=7,
        ),
    ]


@pytest.mark.parametrize("lengths", [range(1, 1_025), range(590, 610), [1]])
def test_plan_stays_compact_with_low_padding_at_scale(lengths):
    counts = np.random.default_rng(0).integers(10**7, 10**9, len(lengths)).tolist()
    plan = plan_packs(dict(zip(lengths, counts, strict=True)), 1_024, 0.005)
    total_tokens = sum(step.count * step.length for step in plan)
    assert total_tokens == sum(
        length * count for length, count in zip(lengths, counts, strict=True)
    )
    assert (
        total_tokens
        >= 0.995 * 1_024 * max(step.first_sequence + step.count for step in plan)
        and len(plan) < 50_000
    )


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    pieces_df = pack(
        tokenize(documents(spark, EDGE_CASE_ROWS), get_default_tokenizer_path()),
        capacity=100,
    )
    rows = pieces_df.collect()
    check_sequence_lengths(rows, 100)
    sequences = {
        row.sequence_id: decoded(row.ids)
        for row in assemble_sequences(pieces_df, 100).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {100}
    unpacked = Counter(
        (row.doc_id, row.start + i, sequences[row.sequence_id][row.offset + i])
        for row in rows
        for i in range(row.length)
    )
    assert unpacked == Counter(
        (doc_id, *token)
        for doc_id, text in EDGE_CASE_ROWS
        for token in enumerate(ids_of(text))
    )
    assert (
        pack(tokenize(documents(spark, []), get_default_tokenizer_path())).collect()
        == []
    )


def test_equal_length_documents_pack_densely_and_independently_of_partitioning(spark):
    tokenized_df = tokenize(
        documents(spark, [generate_text(0, 30)] * 800), get_default_tokenizer_path()
    )
    baseline, repartitioned = (
        sorted(map(tuple, pack(tokenized_df.repartition(n), 100).collect()))
        for n in (1, 7)
    )
    assert baseline == repartitioned
    assert sum(row[3] for row in baseline) > 0.99 * 100 * len(
        {row[5] for row in baseline}
    )


def test_job_packs_every_token_once_with_low_padding(spark, tiny_dir, ids_of):
    pieces = packed_pieces(spark, tiny_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc in read_input_rows(tiny_dir, "documents"):
        ids = np.array(ids_of(doc["text"]), "<u4")
        position = 0
        for piece in pieces_by_doc[doc["doc_id"]]:
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            assert piece.ids_crc32 == zlib.crc32(
                ids[position : position + piece.length]
            )
            position += piece.length
        assert position == len(ids)
    sequence_lengths = check_sequence_lengths(pieces, 1_024)
    assert sequence_lengths.total() > 0.99 * 1_024 * len(sequence_lengths)


def test_splitting_before_punctuation_preserves_token_ids():
    tokenizer_json = Path(get_default_tokenizer_path()).read_text(encoding="utf-8")
    fragments = [
        "a",
        "Z",
        "é",
        "7",
        ".",
        ",",
        "'",
        "'s",
        " ",
        "\n",
        "@",
        "[",
        "<|endoftext|>",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=4)]
    encoder = Encoder(tokenizer_json, 0)
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    actual = [
        np.frombuffer(ids, encoder.id_type).tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [[*encoding.ids, 0] for encoding in expected]
