"""Text tokenization using a tokenizer file from the ``tokenizers`` library.

Each document's token ids are packed into one binary value of little-endian unsigned integers, two bytes each if the
vocabulary fits.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from lotcast.errors import MissingInputError
from lotcast.llm.blocks import (
    block_udf,
    flatten_bytes,
    from_flat_bytes,
    compute_prefix_sums,
)
from lotcast.llm.corpus import sanitize_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_BLOCK_SIZE_BYTES = 2 << 20
_MAX_CACHE_BYTES = 16 << 20
_CHUNKS_PER_CALL = 256


def get_default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE tokenizer, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to a folder with {DEFAULT_TOKENIZER}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the token count ``doc_tokens`` and the packed token ``ids``.

    ``end_id`` is appended to every text and no other special tokens are added, so a null or empty text yields only
    ``end_id``. The tokenizer file is read on the driver and sent to the executors.
    """
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)
    ids = block_udf(encoder.encode, "BINARY", _BLOCK_SIZE_BYTES)(sanitize_text())
    encoded = docs.select("doc_id", ids.alias("ids"))
    return encoded.select(
        "doc_id",
        expr(f"length(ids) DIV {encoder.id_type.itemsize} AS doc_tokens"),
        "ids",
    )


class Encoder:
    """Caching tokenizer wrapper that produces identical ids, several times faster for plain byte-level BPE.

    In such a tokenizer, no token crosses from a visible character to the whitespace after it, or from a letter to a
    period or comma. Texts are therefore split into *chunks* at those boundaries, and each task only tokenizes the
    chunks missing from its cache.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._can_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        )
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value holding its token ids followed by the end token."""
        ids, offsets = self._by_chunks(texts) if self._can_cut else self._whole(texts)
        byte_offsets = (offsets + np.arange(len(offsets))) * self.id_type.itemsize
        return from_flat_bytes(
            np.insert(ids, offsets[1:], self._end_id), byte_offsets, pa.binary()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return tokenizer

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.string())
        self._chunk_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, self.id_type)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), compute_prefix_sums(np.array(list(map(len, ids))))

    def _by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        chunks = from_flat_bytes(data, split_points, pa.string()).dictionary_encode()
        if self._chunks.nbytes + self._chunk_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(chunks.dictionary, self._chunks).fill_null(-1).to_numpy().copy()
        )
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = len(self._chunks) + np.arange(
                len(cache_misses)
            )
            self._remember(chunks.dictionary.take(cache_misses))
        ids = self._chunk_ids.take(cache_indices[chunks.indices.to_numpy()])
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _remember(self, chunks: pa.Array) -> None:
        """Tokenize ``chunks`` and add them to the cache.

        Chunks are concatenated where safe to reduce tokenizer calls, then their ids are split by token byte length.
        """
        data, offsets = flatten_bytes(chunks)
        can_concat = _find_safe_split_points(data)[offsets]
        can_concat[::_CHUNKS_PER_CALL] = False
        ids, _ = self._whole(from_flat_bytes(data, offsets[~can_concat], pa.string()))
        token_offsets = np.searchsorted(
            compute_prefix_sums(self._token_bytes[ids]), offsets
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._chunk_ids = pa.concat_arrays(
            [self._chunk_ids, pa.ListArray.from_arrays(token_offsets, ids)]
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Flag UTF-8 offsets where a space or newline follows a visible character, or a period or comma follows a letter."""
    is_split_point = np.append((data == ord(" ")) | (data == ord("\n")), False)
    is_split_point[0] = False
    is_split_point[1:] &= data > ord(" ")
    # Non-ASCII whitespace is either two bytes with lead byte C2, or three bytes with lead byte E1 to E3.
    is_split_point[2:] &= data[:-1] != 0xC2
    is_split_point[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = (data | 0x20) - ord("a") < 26
    is_split_point[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return is_split_point


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all(
                "!" <= character <= "~" and character not in ".,"
                for character in token["content"]
            )
            and not any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in config.get("added_tokens", [])
        )
    )
