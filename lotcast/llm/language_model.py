"""Score each document's likelihood under a recurrent language model trained on the corpus.

A document's *tokens* are its lowercased, whitespace-separated words plus an end-of-sequence (EOS) token. Tokens are
encoded as *symbols*: EOS and the most frequent words each have their own, and every other word is hashed into a bucket
by its *suffix*, the last three bytes. The suffix is a good signal of language, part of speech and trailing punctuation,
even for unseen words. A bucket's probability is split among its words and one unknown word in proportion to their
add-one smoothed counts. The model is therefore a distribution over the full vocabulary, and before training it is an
add-one unigram model.

There is no sampling: all words are counted and training makes one pass over every training document. In each round, a
model replica is trained on each shard of documents and the replicas' parameters are averaged. Shard assignment depends
only on the data, so the model is reproducible on any cluster.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
)

from lotcast.llm.averaging import train_and_average_replicas
from lotcast.llm.blocks import (
    LARGE_BLOCK_BYTES,
    compute_block_slices,
    block_udf,
    flatten_bytes,
    from_flat_bytes,
    to_struct_array,
)
from lotcast.llm.corpus import sanitize_text
from lotcast.llm.gru import EOS_ID, Gru
from lotcast.llm.words import WHITE_SPACE, TokenizedTexts
from lotcast.session import staged

# Symbol IDs are ordered: EOS, suffix buckets, then the words with dedicated symbols.
_FIRST_SUFFIX_ID = EOS_ID + 1
_SYMBOL_DTYPE = np.dtype("<u2")
_SUFFIX_BYTES = 3
_SUFFIX_HASH_MULTIPLIER = 2_654_435_761

# Longer words are counted and looked up by digest, which bounds the broadcast size without excluding them.
_MAX_KEY_BYTES = 48


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model and training hyperparameters. Time per token grows with ``state_size`` and the square root of ``symbols``.

    ``endings`` is the number of symbols used as suffix buckets. The counts of up to ``broadcast_words`` frequent words
    are broadcast; the rest are looked up with a join.
    """

    symbols: int = 1_280
    endings: int = 256
    classes: int = 20
    embedding_size: int = 8
    state_size: int = 16
    rounds: int = 3
    tokens_per_shard: int = 1_000_000
    learning_rate: float = 0.03
    broadcast_words: int = 500_000
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.endings < self.symbols <= np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError(
                "The network takes up to 65,535 symbols: the end, at least one ending, and any words."
            )


DEFAULT_LANGUAGE_MODEL_SETTINGS = LanguageModelSettings()


@dataclass(frozen=True)
class _Vocabulary:
    """Training set counts for ``frequent`` words (sorted by descending count), ``rare`` words and suffix buckets."""

    tokens: int
    distinct: int
    documents: int
    frequent: pa.Table
    rare: DataFrame
    ending_masses: np.ndarray

    def symbol_masses(self, max_symbols: int) -> np.ndarray:
        """Sum the add-one smoothed word counts for each symbol. Each suffix bucket also includes one unknown word."""
        n_buckets = len(self.ending_masses)
        top_words = self.frequent.slice(0, max_symbols - _FIRST_SUFFIX_ID - n_buckets)
        word_masses = top_words["count"].to_numpy() + 1.0
        excluded_masses = np.bincount(
            _hash_suffixes(top_words["word"].combine_chunks(), n_buckets),
            word_masses,
            n_buckets,
        )
        return np.concatenate(
            [[self.documents + 1], self.ending_masses - excluded_masses, word_masses]
        )


def score_language(
    docs_df: DataFrame,
    held_out: Column,
    settings: LanguageModelSettings = DEFAULT_LANGUAGE_MODEL_SETTINGS,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and two log10 probabilities of the full text: ``base_score`` from the add-one unigram model and ``score`` from the
    GRU. Null or empty text is a single EOS token. Duplicate rows are each counted and scored. If the training set is
    empty, all tokens are unknown and the model stays untrained. Other columns are ignored, and empty input returns no
    rows. Very long texts are not truncated; each is processed token by token in a single task.
    """
    texts_df = docs_df.select(
        "doc_id",
        sanitize_text().alias("text"),
        coalesce(held_out, lit(False)).alias("held_out"),
    )
    vocabulary = _count_tokens(texts_df.filter("NOT held_out").select("text"), settings)
    masses = vocabulary.symbol_masses(settings.symbols)
    encoded_df = staged(
        _encode(texts_df, vocabulary, len(masses)).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    model = _train(
        encoded_df.filter("NOT held_out"), masses, vocabulary.tokens, settings
    )

    def score_symbols(documents: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(documents)
        symbols = data.view(_SYMBOL_DTYPE)
        offsets = offsets // _SYMBOL_DTYPE.itemsize
        log_normalizers = np.add.reduceat(np.log10(masses)[symbols], offsets[:-1])
        return pa.array(
            model.log_likelihoods(symbols, offsets) / math.log(10) - log_normalizers
        )

    rare_stats_df = (
        encoded_df.selectExpr("row_no", "explode(rare_words) AS word")
        .join(vocabulary.rare, "word")
        .groupBy("row_no")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    symbol_score = block_udf(score_symbols, "DOUBLE", 2 * LARGE_BLOCK_BYTES)("symbols")
    scored_df = encoded_df.withColumn("symbol_score", symbol_score).drop(
        "symbols", "rare_words"
    )
    log_counts = expr("log_counts + coalesce(rare_log_counts, 0)") + math.log10(
        vocabulary.documents + 1
    )
    return scored_df.join(rare_stats_df, "row_no", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (expr("known + coalesce(rare_known, 0)") + int(vocabulary.documents > 0)).alias(
            "n_known"
        ),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (
            log_counts
            - col("n_tokens") * math.log10(vocabulary.tokens + vocabulary.distinct + 1)
        ).alias("base_score"),
        (log_counts + col("symbol_score")).alias("score"),
    )


def _count_tokens(texts_df: DataFrame, settings: LanguageModelSettings) -> _Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Words are never empty, so the empty string can represent EOS.
            yield pa.record_batch({"word": [""], "count": [batch.num_rows]})
            for block_slice in compute_block_slices(batch["text"], LARGE_BLOCK_BYTES):
                word_counts = _compute_word_keys(
                    TokenizedTexts(batch["text"][block_slice], WHITE_SPACE)
                ).value_counts()
                yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    partial_counts_df = texts_df.mapInArrow(count_words, "word STRING, count BIGINT")
    counts_df = staged(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    bands = (
        counts_df.groupBy(expr("floor(8 * log2(count))"))
        .agg(
            expr("max(count) AS highest"),
            expr("count(*) AS words"),
            expr("sum(count) AS tokens"),
            expr("sum(if(word = '', count, 0)) AS ends"),
        )
        .collect()
    )
    # Broadcast as many whole frequency bands as fit, highest first, so that frequent words are never shuffled.
    broadcast_limit = settings.broadcast_words
    rare_bands = [
        band
        for band in bands
        if sum(b.words for b in bands if b.highest >= band.highest) > broadcast_limit
    ]
    max_rare_count = max((band.highest for band in rare_bands), default=0)
    is_frequent = (col("count") > max_rare_count) & (col("word") != "")
    suffix_expr = (
        f"bigint(conv(hex(substring(binary(word), -{_SUFFIX_BYTES})), 16, 10))"
    )
    suffix_bucket = expr(
        f"shiftright({suffix_expr} * {_SUFFIX_HASH_MULTIPLIER}, 24) % {settings.endings}"
    )
    mass_by_bucket = dict(
        counts_df.filter("word != ''")
        .groupBy(suffix_bucket)
        .agg(expr("sum(count + 1)"))
        .collect()
    )
    return _Vocabulary(
        tokens=sum(band.tokens for band in bands),
        distinct=sum(band.words for band in bands),
        documents=sum(band.ends for band in bands),
        frequent=counts_df.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")]),
        rare=counts_df.filter(~is_frequent),
        ending_masses=np.array(
            [mass_by_bucket.get(bucket, 0) + 1 for bucket in range(settings.endings)]
        ),
    )


def _compute_word_keys(words: TokenizedTexts) -> pa.Array:
    """Return all words in order, replacing long ones with a digest. A leading space keeps digests distinct from words."""
    strings = words.strings()
    is_long = pc.greater(pc.binary_length(strings), _MAX_KEY_BYTES)
    digests = [
        f" {hashlib.sha256(word.encode()).hexdigest()[:40]}"
        for word in strings.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(strings, is_long, pa.array(digests))
        if digests
        else strings
    )


def _hash_suffixes(keys: pa.Array, n_buckets: int) -> np.ndarray:
    """Return each word's suffix bucket. Must match the Spark expression in :func:`_count_tokens`."""
    data, offsets = flatten_bytes(keys)
    suffixes = np.zeros(len(keys), np.int64)
    lengths = np.diff(offsets)
    for offset_from_end in range(_SUFFIX_BYTES, 0, -1):
        suffixes = suffixes << 8 | data.take(
            offsets[1:] - offset_from_end, mode="clip"
        ) * (lengths >= offset_from_end)
    return (suffixes * _SUFFIX_HASH_MULTIPLIER >> 24) % n_buckets


def _encode(texts_df: DataFrame, vocabulary: _Vocabulary, n_symbols: int) -> DataFrame:
    """Encode each text as ``symbols``, aggregate its frequent-word counts and list its ``rare_words`` to join later."""
    frequent_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        vocabulary.frequent
    )
    n_buckets = len(vocabulary.ending_masses)

    def encode_block(block: pa.Array) -> pa.Array:
        frequent = frequent_broadcast.value
        words = TokenizedTexts(block, WHITE_SPACE)
        keys = _compute_word_keys(words)
        rank = pc.index_in(keys, frequent["word"]).fill_null(-1).to_numpy()
        frequent_indices = np.flatnonzero(rank >= 0)
        rare_indices = np.flatnonzero(rank < 0)
        log_counts = np.log10(frequent["count"].to_numpy() + 1)[rank[frequent_indices]]
        word_ids = _FIRST_SUFFIX_ID + n_buckets + rank
        symbols = np.where(
            (rank >= 0) & (word_ids < n_symbols),
            word_ids,
            _FIRST_SUFFIX_ID + _hash_suffixes(keys, n_buckets),
        )
        symbols = np.insert(symbols.astype(_SYMBOL_DTYPE), words.first[1:], EOS_ID)
        return to_struct_array(
            n_tokens=words.counts + 1,
            known=np.diff(np.searchsorted(frequent_indices, words.first)),
            log_counts=np.bincount(
                words.text_numbers()[frequent_indices], log_counts, len(block)
            ).astype(float),
            symbols=from_flat_bytes(
                symbols,
                (words.first + np.arange(len(block) + 1)) * _SYMBOL_DTYPE.itemsize,
                pa.binary(),
            ),
            rare_words=pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, words.first), keys.take(rare_indices)
            ),
        )

    schema = "n_tokens BIGINT, known BIGINT, log_counts DOUBLE, symbols BINARY, rare_words ARRAY<STRING>"
    encoded_df = texts_df.withColumn(
        "encoded", block_udf(encode_block, schema, LARGE_BLOCK_BYTES)("text")
    )
    return encoded_df.select("doc_id", "held_out", "encoded.*")


def _train(
    encoded_df: DataFrame,
    masses: np.ndarray,
    n_tokens: int,
    settings: LanguageModelSettings,
) -> Gru:
    model = Gru.untrained(
        masses,
        settings.classes,
        settings.embedding_size,
        settings.state_size,
        settings.seed,
    )
    n_shards = max(math.ceil(n_tokens / settings.rounds / settings.tokens_per_shard), 1)
    examples_df = encoded_df.selectExpr(
        "xxhash64(doc_id, symbols) AS position", "symbols"
    )
    examples_df = examples_df.withColumn(
        "shard", pmod("position", lit(n_shards * settings.rounds))
    )
    lr_schedule = np.linspace(settings.learning_rate, 0, settings.rounds + 1).tolist()
    for round_index in range(settings.rounds):
        round_df = examples_df.filter(col("shard") % settings.rounds == round_index)
        model = _train_round(
            model,
            round_df,
            n_shards,
            lr_schedule[round_index],
            lr_schedule[round_index + 1],
        )
    return model


def _train_round(
    model: Gru, examples_df: DataFrame, n_shards: int, start_lr: float, end_lr: float
) -> Gru:
    def train_shard(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray]:
        # Deduplicate by position (a hash of doc_id and symbols) so that duplicate rows can't inflate a shard.
        documents = {}
        for batch in batches:
            documents.update(
                zip(
                    batch["position"].to_pylist(),
                    batch["symbols"].to_pylist(),
                    strict=True,
                )
            )
        symbols = np.frombuffer(
            b"".join(documents[position] for position in sorted(documents)),
            _SYMBOL_DTYPE,
        )
        return len(symbols), model.trained_on(symbols, start_lr, end_lr).parameters

    mean_parameters = train_and_average_replicas(examples_df, n_shards, train_shard)
    return model if mean_parameters is None else model.with_parameters(mean_parameters)
