import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from lotcast.llm.corpus import read_table
from lotcast.llm.jobs import fit_corpus_toxicity_model, document_toxicity
from lotcast.llm.ordinal import SparseRows, fit_ordinal
from lotcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity, term_slots
from tests.helpers import assert_rows_equal, make_df, read_input_rows
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    alphanumeric_words,
    assert_retained_docs,
    documents,
    generate_text,
)

# Synthetic test data: nonsense words are placeholders for mild and severe insults.
TOXIC_SUFFIXES = ("", " grumble grumble", " blargh grumble blargh")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [generate_text(i, 40) + TOXIC_SUFFIXES[i % 3] for i in range(300)]
        + EDGE_CASE_ROWS,
    )
    labels = [(i, i % 3) for i in range(300)] + [
        (None, 2),
        (0, None),
        (2, 0),
        (900, 0),
        (904, 0),
    ]
    return fit_toxicity(docs, make_df(spark, "doc_id BIGINT, grade INT", labels))


def test_fit_ordinal_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = (rng.random((20_000, 3)) < 0.4).astype(float)
    latent = dense @ [2.0, 0.5, 0.0] + rng.logistic(size=len(dense))
    row, column = np.nonzero(dense)
    features = SparseRows(len(dense), row, column, dense[row, column])
    weights, thresholds = fit_ordinal(features, np.digitize(latent, [0, 1, 3]), 3, 0.0)
    assert weights == pytest.approx([2.0, 0.5, 0.0], abs=0.1)
    assert thresholds == pytest.approx([0, 1, 3], abs=0.1)


def test_predicts_grade_and_severity_for_unseen_texts(spark, model):
    scored_df = score_toxicity(
        documents(
            spark,
            [generate_text(1_000 + n, 40) + TOXIC_SUFFIXES[n % 3] for n in range(30)],
        ),
        model,
    )
    assert list(model.grades) == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    for row in scored_df.collect():
        assert (row.grade, row.rejected) == (row.doc_id % 3, row.doc_id % 3 > 0)
        assert row.severity == pytest.approx(row.doc_id % 3, abs=0.25)


def test_long_documents_are_rejected_only_when_toxic(spark, model):
    scattered_toxic_text = " ".join(
        generate_text(i, 197) + TOXIC_SUFFIXES[2] for i in range(1_500)
    )
    toxic = TOXIC_SUFFIXES[2] * 3
    clean = VERY_LONG_TEXT
    texts = [
        scattered_toxic_text,
        f"{toxic} {clean}",
        f"{clean}{toxic} {clean}",
        clean + toxic,
        clean,
    ]
    assert [
        row.rejected for row in score_toxicity(documents(spark, texts), model).collect()
    ] == [True] * 4 + [False]


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (None, TOXIC_SUFFIXES[2]),
            (1, TOXIC_SUFFIXES[1]),
            (1, TOXIC_SUFFIXES[1]),
        ],
    )
    assert_retained_docs(drop_toxic(docs, model), docs, EDGE_CASE_ROWS)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_rejects_nothing_with_fewer_than_two_grades(spark, labels):
    docs = documents(spark, TOXIC_SUFFIXES)
    fallback_model = fit_toxicity(
        docs, make_df(spark, "doc_id BIGINT, grade INT", labels)
    )
    assert [
        (row.severity, row.rejected)
        for row in score_toxicity(docs, fallback_model).collect()
    ] == [(0.0, False)] * 3


def test_predicts_mean_label_without_informative_terms(spark):
    docs = documents(spark, ["a", "b", "c", "d"])
    baseline_model = fit_toxicity(
        docs,
        make_df(spark, "doc_id BIGINT, grade INT", [(0, 1), (1, 0), (2, 0), (3, 0)]),
    )
    assert [
        row.severity for row in score_toxicity(docs, baseline_model).collect()
    ] == pytest.approx([0.25] * 4, abs=0.01)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    fitted_model = fit_toxicity(
        docs, labels.filter("doc_id % 4 != 0").withColumn("grade", col("toxic"))
    )
    held_out_df = score_toxicity(docs, fitted_model).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    rejection_rates = dict(
        held_out_df.groupBy("toxic").agg(avg(col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[1] >= 0.75 and rejection_rates[0] <= 0.03


def test_retains_all_terms_positively_correlated_with_grade(spark):
    toxic_terms = [f"{i:03x}" for i in range(4_000)] + [f"{i:x}z" for i in range(6_000)]
    docs = documents(
        spark,
        [
            generate_text(n, 20) if n % 5 else " ".join([f"w{n}", *toxic_terms])
            for n in range(40)
        ],
    )
    fitted_model = fit_toxicity(
        docs,
        make_df(
            spark, "doc_id BIGINT, grade INT", [(n, int(n % 5 == 0)) for n in range(40)]
        ),
    )
    assert set(term_slots(pa.array(toxic_terms)).to_pylist()) <= set(
        fitted_model.terms.tolist()
    )


def test_job_matches_sliding_window_reference(spark, sample_dir):
    fitted_model = fit_corpus_toxicity_model(spark, sample_dir)
    words_by_doc = {
        doc["doc_id"]: alphanumeric_words(doc["text"].lower())
        for doc in read_input_rows(sample_dir, "documents")
    }

    def extract_terms(words):
        return [
            *words,
            *(
                f"{word[:prefix_len]}*"
                for word in words
                for prefix_len in (4, 6)
                if len(word) >= prefix_len
            ),
        ]

    terms = extract_terms({word for words in words_by_doc.values() for word in words})
    slots = dict(zip(terms, term_slots(pa.array(terms)).to_pylist(), strict=True))
    weights = dict(zip(fitted_model.terms.tolist(), fitted_model.weights, strict=True))

    def score_window(words):
        counts = Counter(slots[term] for term in extract_terms(words))
        total = sum(
            weights[slot] * (1 + math.log(counts[slot]))
            for slot in counts.keys() & weights.keys()
        )
        return total / math.sqrt(1 + len(words) / 100)

    expected = []
    for doc_id, words in words_by_doc.items():
        windows = [
            words,
            words[-200:],
            *(words[start : start + 200] for start in range(0, len(words) - 200, 100)),
        ]
        exceedance_probs = 1 / (
            1 + np.exp(fitted_model.thresholds - max(map(score_window, windows)))
        )
        severity = float(
            fitted_model.grades[0] + exceedance_probs @ np.diff(fitted_model.grades)
        )
        expected.append(
            (
                doc_id,
                severity,
                fitted_model.grades[sum(exceedance_probs > 0.5)],
                severity > 0.5,
            )
        )
    assert_rows_equal(document_toxicity(spark, sample_dir), expected)
    assert {row[-1] for row in expected} == {True, False}
