import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lotcast.llm.gru import EOS_ID, Gru
from lotcast.llm.jobs import document_likelihoods
from lotcast.llm.language_model import LanguageModelSettings, score_language
from tests.helpers import assert_rows_equal, read_input_rows
from tests.llm.rows import EDGE_CASE_ROWS, documents, generate_text, spaced_words


@pytest.fixture
def network():
    gru = Gru([0, 1, 3, 7], embedding_size=3, state_size=4)
    return gru.with_parameters(
        np.random.default_rng(0).normal(0, 0.7, len(gru.parameters))
    )


def reference_log_likelihood(network, token_ids):
    weights = network.weights()
    state_size = network.state_size
    state, total = np.zeros(state_size), 0.0
    for previous_id, token_id in zip([EOS_ID, *token_ids[:-1]], token_ids, strict=True):
        input_proj = np.split(
            weights.from_input @ weights.embedding[previous_id]
            + weights.gate_bias[:, 0],
            3,
        )
        state_proj = np.split(weights.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id = np.searchsorted(network.class_bounds, token_id, side="right") - 1
        class_scores = np.exp(weights.to_class @ state + weights.class_bias[:, 0])
        token_scores = np.exp(weights.to_symbol @ state + weights.symbol_bias[:, 0])
        in_class_prob = (
            token_scores[token_id]
            / token_scores[
                network.class_bounds[class_id] : network.class_bounds[class_id + 1]
            ].sum()
        )
        total += math.log(class_scores[class_id] / class_scores.sum() * in_class_prob)
    return total


def reference_unigram_scores(rows, is_held_out):
    tokenized = [(doc_id, [*spaced_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            *(
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized
    ]


def test_batched_windowed_scoring_matches_per_document_likelihood(network):
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, 7, length), EOS_ID]
        for length in (0, 1, 15, 16, 700, 333, *[3] * 520)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences]
    )


def test_backpropagation_matches_finite_differences(network):
    sequences = [[3, 1, 6, EOS_ID], [2, EOS_ID], [5, 5, 4, 1, 2, EOS_ID]]
    token_ids = np.concatenate(sequences)
    inputs, targets = (
        stream.reshape(2, 6).T for stream in (np.roll(token_ids, 1), token_ids)
    )
    gradient, _ = network.gradient(inputs, targets, np.zeros((4, 2)))

    def loss(delta):
        return -network.with_parameters(network.parameters + delta).log_likelihoods(
            token_ids, np.array([0, 4, 6, 12])
        )

    steps = 1e-6 * np.eye(len(gradient))
    assert gradient == pytest.approx(
        [(loss(step) - loss(-step)).sum() / 2e-6 for step in steps], abs=1e-6
    )


def test_network_learns_long_range_dependency():
    # The last word repeats the first, five words earlier.
    first_tokens = np.random.default_rng(2).integers(1, 3, 4_000)
    token_ids = np.column_stack(
        [
            first_tokens,
            *[np.full_like(first_tokens, 3)] * 4,
            first_tokens,
            0 * first_tokens,
        ]
    ).ravel()
    model = Gru.untrained(np.bincount(token_ids), 2, 8, 16, seed=0)
    for batch in np.split(token_ids, 4):
        model = model.trained_on(batch, 0.05, 0.01)
    eval_token_ids = np.array([1, 3, 3, 3, 3, 1, EOS_ID, 1, 3, 3, 3, 3, 2, EOS_ID])
    match_score, mismatch_score = model.log_likelihoods(
        eval_token_ids, np.array([0, 7, 14])
    )
    assert match_score > math.log(0.3) and mismatch_score < match_score - 3


def test_edge_case_rows_with_partial_vocabulary_broadcast_and_untrained_network(spark):
    rows = [
        *EDGE_CASE_ROWS[:-1],
        (906, generate_text(1, 30_000)),
        (907, "x" * 99 + " w1 unseen"),
        (908, "x" * 99),
    ]
    settings = LanguageModelSettings(
        symbols=20,
        endings=7,
        classes=4,
        rounds=1,
        learning_rate=0.0,
        broadcast_words=50,
    )
    scored = score_language(
        documents(spark, rows), col("doc_id") % 2 == 1, settings
    ).collect()
    assert_rows_equal(
        [row[:6] for row in scored],
        reference_unigram_scores(rows, lambda doc_id: bool(doc_id and doc_id % 2)),
    )
    # The unigram model has a single out-of-vocabulary token, while the network has one per suffix bucket.
    smoothed_total = 1 + len(
        {
            word
            for doc_id, text in rows
            if not (doc_id or 0) % 2
            for word in spaced_words(text)
        }
    )
    smoothed_total += scored[0].train_tokens
    expected = [
        row.base_score
        + row.n_tokens * math.log10((smoothed_total + 1) / (smoothed_total + 7))
        for row in scored
    ]
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-6)


def test_network_conditions_on_rare_and_long_words(spark):
    # The first word, which is unique or very long, determines the second.
    templates = [
        "{}ing now",
        "{}ted then",
        "a" * 49 + " here",
        "b" + "a" * 48 + " there",
    ]
    train_texts = [templates[i % 4].format(i) for i in range(4_000)]
    first_words, second_words = zip(
        *(template.format("unseen").split() for template in templates), strict=True
    )
    eval_texts = [
        f"{first} {second}" for first in first_words for second in second_words
    ]
    settings = LanguageModelSettings(
        symbols=71, endings=64, classes=4, rounds=2, learning_rate=0.05
    )
    scored_df = score_language(
        documents(spark, train_texts + eval_texts),
        col("doc_id") >= len(train_texts),
        settings,
    )
    scores = np.reshape(
        [row.score for row in scored_df.filter("held_out").orderBy("doc_id").collect()],
        (4, 4),
    )
    assert (scores.diagonal() > np.sort(scores)[:, -2] + 1).all()


def test_empty_training_set(spark):
    assert score_language(documents(spark, []), lit(False)).collect() == []
    (row,) = score_language(documents(spark, ["two words"]), lit(True)).collect()
    assert row[:6] == (0, True, 3, 0, 0, 0.0) and row.score == pytest.approx(
        -3 * math.log10(1 + 256)
    )


def test_scores_are_independent_of_partitioning(spark, session_settings):
    docs_df = documents(spark, [generate_text(seed, 60) for seed in range(60)])
    settings = LanguageModelSettings(
        symbols=50, endings=9, classes=4, rounds=2, tokens_per_shard=600
    )
    scores = []
    for num_partitions in (2, 11):
        session_settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        scored_df = score_language(
            docs_df.repartition(num_partitions), lit(False), settings
        )
        scores.append({row.doc_id: row.score for row in scored_df.collect()})
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)


def test_job_matches_reference_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, sample_dir
):
    scored = document_likelihoods(spark, sample_dir).collect()
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_input_rows(sample_dir, "documents")
    ]
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_rows_equal([row[:6] for row in scored], expected)
    held_out = [row for row in scored if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.15 * sum(
        row.n_tokens for row in held_out
    )
