import math
import zlib
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from lotcast.llm.factorisation_machine import (
    FeatureRows,
    compute_shapley_values,
    gradient,
    predict_proba,
)
from lotcast.llm.jobs import document_quality, quality_reasons, quality_thresholds
from lotcast.llm.quality import (
    QualitySettings,
    drop_low_quality,
    explain_quality,
    fit_quality,
    score_quality,
    build_threshold_report,
)
from lotcast.llm.quality_features import (
    BYTE_CLASSES,
    METADATA_OFFSET,
    WORD_OFFSET,
    NUM_KNOTS,
    extract_quality_features,
)
from tests.helpers import (
    assert_rows_equal,
    make_df,
    read_input_rows,
    collect_sorted_rows,
)
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    alphanumeric_words,
    assert_retained_docs,
    documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
SMALL_SETTINGS = QualitySettings(word_slots=512, min_updates=40)
ROWS = FeatureRows(
    np.array([0, 1, 4, 6]),
    np.array([2, 0, 2, 3, 1, 3]),
    np.array([1, 0.5, -2, 1, 0.3, 0.7]),
)


def reference_text_statistics(text):
    def duplicate_ratio(items):
        return 1 - len(set(items)) / len(items) if items else 0

    data = f"{text}\n".encode()
    words = alphanumeric_words(text)
    ngrams = [tuple(words[start : start + 4]) for start in range(len(words) - 3)]
    return [
        *(
            sum(map(data.count, byte_class)) / len(data)
            for byte_class in BYTE_CLASSES.values()
        ),
        len(words) / (len(words) + 500),
        len(words) / len(data),
        max(Counter(words).values()) / len(words) if words else 0,
        *map(
            duplicate_ratio,
            (words, ngrams, [line for line in text.split("\n") if line]),
        ),
    ]


def test_sum_of_squares_identity_matches_pairwise_sum():
    parameters = np.random.default_rng(0).normal(0, 0.5, (4, 4))
    expected = []
    for start, end in zip(ROWS.bounds, ROWS.bounds[1:], strict=False):
        terms = parameters[ROWS.feature[start:end]] * ROWS.value[start:end, None]
        score = terms[:, 0].sum() + sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        expected.append(1 / (1 + math.exp(-score)))
    assert predict_proba(parameters, ROWS) == pytest.approx(expected)


def test_shapley_values_match_mean_marginal_contribution_over_permutations():
    parameters = np.random.default_rng(2).normal(0, 0.5, (4, 3))
    row = ROWS.take(np.array([1]))
    contributions = np.zeros(3)

    def log_odds(active_indices):
        (probability,) = predict_proba(
            parameters,
            row._replace(value=row.value * np.isin(range(3), active_indices)),
        )
        return math.log(probability / (1 - probability))

    for order in permutations(range(3)):
        for step, index in enumerate(order):
            contributions[index] += log_odds(order[: step + 1]) - log_odds(order[:step])
    assert compute_shapley_values(parameters, ROWS)[1:4] == pytest.approx(
        contributions / 6
    )


def test_gradient_matches_finite_differences():
    parameters = np.random.default_rng(1).normal(0, 0.5, (4, 3))
    labels = np.array([1, 0, 0.5])

    def loss(delta):
        probabilities = predict_proba(parameters + delta, ROWS)
        return -(
            labels @ np.log(probabilities) + (1 - labels) @ np.log(1 - probabilities)
        )

    active_features, grad = gradient(parameters, ROWS, labels)
    steps = 1e-6 * np.eye(12).reshape(12, 4, 3)
    assert active_features.tolist() == [0, 1, 2, 3]
    assert grad.ravel() == pytest.approx(
        [(loss(step) - loss(-step)) / 2e-6 for step in steps], abs=1e-6
    )


def test_features_match_per_document_reference(tiny_dir):
    texts = [doc["text"] for doc in read_input_rows(tiny_dir, "documents")] + [
        text or "" for _, text in EDGE_CASE_ROWS
    ]
    rows = extract_quality_features(
        pa.array(texts), pa.array([[-3]] * len(texts)), word_slots=2**30
    )
    for i, text in enumerate(texts):
        _, indices, values = rows.take(np.array([i]))
        dense = np.bincount(
            indices[indices < WORD_OFFSET], values[indices < WORD_OFFSET], WORD_OFFSET
        )
        sqrt_stats = dense[1:METADATA_OFFSET].reshape(-1, NUM_KNOTS) @ np.linspace(
            0, 1, NUM_KNOTS
        )
        assert (
            sqrt_stats**2 == pytest.approx(reference_text_statistics(text), abs=1e-6)
            and dense[0] == dense[-3] == 1
        )
        counts = Counter(alphanumeric_words(text))
        term_frequencies = sorted(count / counts.total() for count in counts.values())
        assert np.sort(values[indices >= WORD_OFFSET] ** 2) == pytest.approx(
            term_frequencies, abs=1e-6
        )


@pytest.mark.parametrize(("rank", "is_learned"), [(8, True), (0, False)])
def test_learning_word_metadata_interaction_requires_pairwise_terms(
    spark, rank, is_learned
):
    texts = [
        f"{generate_text(i, 6)} {['return ', 'whereas '][i % 2] * 4}"
        for i in range(600)
    ]
    docs = documents(spark, texts).withColumn(
        "kind", expr("if(doc_id % 4 < 2, 'code', NULL)")
    )
    labels = [(i, int(i % 4 in (0, 3))) for i in range(600)]
    model = fit_quality(
        docs,
        make_df(spark, LABELS_SCHEMA, labels[:400]),
        ["kind"],
        QualitySettings(word_slots=512, rank=rank),
    )
    scored_df = score_quality(docs.filter("doc_id >= 400"), model).selectExpr(
        "doc_id", "int(quality_score > 0.5)"
    )
    num_correct = len(set(collect_sorted_rows(scored_df)) & set(labels))
    assert num_correct == 200 if is_learned else num_correct < 160


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *(
            (n, generate_text(n, 50) if n % 2 else "BUY!!! " * (20 + n))
            for n in range(40)
        ),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(
        spark, [*rows, (907, VERY_LONG_TEXT + " BUY!!!" * 900_000)]
    ).withColumn("quality_score", lit(9))
    labels = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (904, 0),
        (904, 1),
        (905, 1),
        (906, 1),
        (900, 0),
        (77, 1),
    ]
    model = fit_quality(
        docs, make_df(spark, LABELS_SCHEMA, labels), settings=SMALL_SETTINGS
    )
    dirty_labels_df = make_df(
        spark, LABELS_SCHEMA, [*labels, (None, 1), (903, None), (902, 7)]
    )
    assert (
        fit_quality(
            docs.union(docs), dirty_labels_df, settings=SMALL_SETTINGS
        ).parameters
        == model.parameters
    ).all()

    scored_df = score_quality(docs, model)
    score_rows = scored_df.select("doc_id", "quality_score").collect()
    scores = dict(score_rows)
    assert scored_df.columns == docs.columns and len(score_rows) == len(rows) + 1
    assert (
        all(0 <= score <= 1 for _, score in score_rows) and scores[900] == scores[901]
    )
    assert (
        scores[907] < 0.5 < scores[906]
    ), "junk counts however late in a text it comes"
    reasons = explain_quality(docs, model).select("doc_id", "quality_reasons").collect()
    assert_rows_equal(
        [
            (doc_id, 1 / (1 + math.exp(-sum(contributions))))
            for doc_id, contributions in reasons
        ],
        score_rows,
    )
    expected = [
        (row.doc_id, row.text)
        for row in scored_df.collect()
        if row.quality_score >= scores[904]
    ]
    assert 0 < len(expected) < len(rows)
    assert_retained_docs(
        drop_low_quality(docs.drop("quality_score"), model, scores[904]),
        docs.drop("quality_score"),
        expected,
    )


def test_threshold_report_matches_filtering_at_each_threshold(spark):
    rng = np.random.default_rng(0)
    boundary_scores = [
        *(step / 100 for step in range(101)),
        *(math.nextafter(step / 100, 0) for step in range(101)),
    ]
    scores = [
        *enumerate([*boundary_scores, *rng.random(98).tolist()]),
        (None, 0.5),
        *[(29, 0.29)] * 100,
    ]
    label_by_id = {
        doc_id: int(rng.random() < score) for doc_id, score in scores[:300:2]
    }
    labels = [
        *label_by_id.items(),
        (29, 0),
        (29, 1),
        (None, 1),
        (31, None),
        (33, 7),
        (999, 1),
    ]
    label_by_id[29] = 0.5

    def build_expected_row(threshold):
        retained_ids = [doc_id for doc_id, score in scores if score >= threshold]
        retained_labels = [
            label_by_id[doc_id] for doc_id in retained_ids if doc_id in label_by_id
        ]
        tp = sum(retained_labels)
        total_positives = sum(label_by_id.get(doc_id, 0) for doc_id, _ in scores)
        metrics = (
            len(retained_ids) / len(scores),
            tp / len(retained_labels) if retained_labels else None,
            tp / total_positives,
        )
        return threshold, len(retained_ids), tp, len(retained_labels) - tp, *metrics

    scored_df = make_df(
        spark, "doc_id BIGINT, quality_score DOUBLE", scores
    ).selectExpr("*", "1 AS step", "1 AS label")
    assert_rows_equal(
        build_threshold_report(scored_df, make_df(spark, LABELS_SCHEMA, labels)),
        map(build_expected_row, boundary_scores[:101]),
    )
    empty_input_report = build_threshold_report(
        scored_df.limit(0), make_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_rows(empty_input_report) == [
        (threshold, 0, 0, 0, None, None, None) for threshold in boundary_scores[:101]
    ]


def test_threshold_job_counts_all_documents_and_only_held_out_labels(spark, tiny_dir):
    held_out = [
        row
        for row in read_input_rows(tiny_dir, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    first_row = quality_thresholds(spark, tiny_dir).first()
    assert (first_row.min_score, first_row.kept) == (
        0,
        len(read_input_rows(tiny_dir, "documents")),
    )
    assert [first_row.kept_bad, first_row.kept_good] == [
        sum(row["quality"] == label for row in held_out) for label in (0, 1)
    ]


def test_feature_contributions_reproduce_document_scores(spark, tiny_dir, out_dir):
    scores_df = document_quality(spark, tiny_dir, out_dir).select("doc_id", "score")
    reasons = collect_sorted_rows(quality_reasons(spark, tiny_dir, out_dir))
    assert_rows_equal(
        [
            (doc_id, 1 / (1 + math.exp(-sum(contributions))))
            for doc_id, *contributions in reasons
        ],
        scores_df,
    )


def test_empty_training_set_gives_neutral_scores(spark):
    for texts, labels in ((["a text", None], []), ([], [(0, 1)])):
        docs = documents(spark, texts)
        scored_df = score_quality(
            docs,
            fit_quality(
                docs, make_df(spark, LABELS_SCHEMA, labels), settings=SMALL_SETTINGS
            ),
        )
        assert [row.quality_score for row in scored_df.collect()] == [0.5] * len(texts)


def test_model_is_independent_of_partitioning(spark, session_settings):
    docs = documents(spark, [generate_text(i, 60) for i in range(90)])
    labels = make_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(90)])
    fitted_parameters = []
    for num_partitions in (2, 11):
        session_settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        settings = QualitySettings(
            word_slots=512,
            max_examples=70,
            cells_per_shard=1_000,
            rounds=2,
            min_updates=5,
        )
        fitted_parameters.append(
            fit_quality(
                docs.repartition(num_partitions), labels, settings=settings
            ).parameters
        )
    assert fitted_parameters[0] == pytest.approx(fitted_parameters[1], abs=1e-6)


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result = collect_sorted_rows(document_quality(spark, sample_dir))
    docs = read_input_rows(sample_dir, "documents")
    labels = read_input_rows(sample_dir, "labels")
    is_held_out = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0 for doc in docs
    }
    assert [row[:2] for row in result] == sorted(is_held_out.items())
    assert all(predicted == (score >= 0.3) for *_, score, predicted in result)
    predictions = {row[0]: row[3] for row in result}
    for quality in (0, 1):
        held_out_ids = [
            row["doc_id"]
            for row in labels
            if is_held_out[row["doc_id"]] and row["quality"] == quality
        ]
        assert (
            sum(predictions[doc_id] == quality for doc_id in held_out_ids)
            >= 0.9 * len(held_out_ids)
            > 0
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out[row["doc_id"]]} for row in labels
    ]
    modified_docs = [doc | {"lang": "xx", "source": None} for doc in docs]
    for name, rows in (("labels", flipped_labels), ("documents", modified_docs)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert collect_sorted_rows(document_quality(spark, str(tmp_path))) == result
