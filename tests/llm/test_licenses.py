import random

import pytest

from lotcast.llm.jobs import document_licenses
from lotcast.llm.license_templates import (
    FAMILY_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from lotcast.llm.licenses import scan_licenses
from tests.helpers import get_executed_plan, read_input_rows
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    alphanumeric_words,
    documents,
    generate_text,
)

WORDS = [f"t{i}" for i in range(20)]
TEMPLATE = LicenseTemplate("twenty words", "test", " ".join(WORDS), 0.8)


def get_matches_by_doc(rows):
    return {
        row.doc_id: [
            (m.first_word, m.word_count, round(m.similarity, 2)) for m in row.matches
        ]
        for row in rows
    }


def fewest_edits(words):
    """Return the minimum edit distance between the template and any contiguous span of ``words``."""
    row = [0] * (len(words) + 1)
    for template_word in WORDS:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != template_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def test_fuzzy_matches_are_found_across_diagonals_and_verified(spark):
    cases = [
        (WORDS, [(5, 20, 1.0)]),
        ([*WORDS[:7], "x", "y", *WORDS[7:]], [(5, 22, 0.9)]),
        ([*WORDS[:5], *WORDS[6:12], *WORDS[13:]], [(5, 18, 0.9)]),
        (
            [word if i not in (1, 8, 9, 15) else "x" for i, word in enumerate(WORDS)],
            [(5, 20, 0.8)],
        ),
        ([*WORDS[:7], *"vwxyz", *WORDS[12:]], []),
        ([*WORDS[10:], *WORDS[:10]], []),
        (WORDS * 2, [(5, 20, 1.0), (25, 20, 1.0)]),
    ]
    texts = [
        f"{generate_text(0, 5)} {' '.join(words)} {generate_text(1, 30)}"
        for words, _ in cases
    ] + [" ".join(WORDS[2:-1])]
    matches = get_matches_by_doc(
        scan_licenses(documents(spark, texts), [TEMPLATE]).collect()
    )
    assert matches == dict(
        enumerate([expected for _, expected in cases] + [[(0, 17, 0.85)]])
    )


def test_unchanged_words_between_nearby_edits_are_not_counted_as_edits(spark):
    # A synthetic paraphrase written for this test.
    text = (
        "This is open and unencumbered code released to the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software"
    )
    assert get_matches_by_doc(scan_licenses(documents(spark, [text])).collect()) == {
        0: [(0, 25, 0.88)]
    }


def test_similarity_matches_brute_force_for_random_edits(spark):
    rng, variants = random.Random(0), []
    for _ in range(1_000):
        words, position = list(WORDS), rng.randrange(20)
        for _ in range(rng.randint(1, 6)):
            position = (position + rng.randint(1, 3)) % len(words)
            words[position : position + 1] = rng.choice(
                [[], ["x"], ["x", words[position]]]
            )
        variants.append(["y"] * rng.randrange(8) + words + ["y"] * rng.randrange(8))
    matches = get_matches_by_doc(
        scan_licenses(documents(spark, map(" ".join, variants)), [TEMPLATE]).collect()
    )
    for doc_id, edit_distance in enumerate(map(fewest_edits, variants)):
        expected = [round(1 - edit_distance / 20, 2)] if edit_distance <= 4 else []
        assert [
            similarity for _, _, similarity in matches[doc_id]
        ] == expected, variants[doc_id]


def test_license_names_match_every_occurrence_and_require_exact_words(spark):
    texts = [
        "CC-BY cc by, cc\nBY",
        "the GNU Public License",
        "MIT licensed, émit license",
    ]
    matches = get_matches_by_doc(scan_licenses(documents(spark, texts)).collect())
    assert matches == {0: [(0, 2, 1.0), (2, 2, 1.0), (4, 2, 1.0)], 1: [], 2: []}


def test_detects_every_standard_notice_with_one_word_changed(spark):
    texts = [
        notice.text.replace(notice.text.split()[5], "changed", 1)
        for notice in NOTICE_TEMPLATES
    ]
    for row in scan_licenses(documents(spark, texts)).collect():
        assert NOTICE_TEMPLATES[row.doc_id].name in [
            match.template for match in row.matches if match.similarity < 1
        ]


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (907, f"{VERY_LONG_TEXT} MIT License")]
    result = scan_licenses(documents(spark, rows)).collect()
    expected = [(doc_id, len(alphanumeric_words(text))) for doc_id, text in set(rows)]
    assert sorted(((row.doc_id, row.n_words) for row in result), key=repr) == sorted(
        expected, key=repr
    )
    assert get_matches_by_doc(row for row in result if row.matches) == {
        907: [(300_000, 2, 1.0)]
    }
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "templates",
    [
        [],
        [LicenseTemplate("no words", "x", "...")],
        [TEMPLATE._replace(min_similarity=0.4)],
    ],
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(documents(spark, []), templates)


def test_job_matches_brute_force_and_uses_no_python_udfs(spark, sample_dir):
    result_df = document_licenses(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc in read_input_rows(sample_dir, "documents"):
        words, row = alphanumeric_words(doc["text"]), rows_by_id.pop(doc["doc_id"])
        phrases = [
            (alphanumeric_words(family.text), family.label)
            for family in FAMILY_NAME_TEMPLATES
        ]
        hits = [
            (i, label)
            for i in range(len(words))
            for phrase, label in phrases
            if words[i : i + len(phrase)] == phrase
        ]
        hit_bounds = (hits[0][0], hits[-1][0]) if hits else (None, None)
        assert row[1:6] == (
            len(words),
            len(hits),
            *hit_bounds,
            ",".join(sorted({label for _, label in hits})),
        )
        assert {label for _, label in hits} <= set(
            row.labels.split(",")
        ) and row.score == bool(row.labels)
    plan = get_executed_plan(result_df)
    assert not rows_by_id and "Python" not in plan and plan.count("FileScan") == 1
