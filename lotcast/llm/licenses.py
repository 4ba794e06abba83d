"""Licence scanning: match documents against templates by diagonal voting, using only built-in Spark functions.

Each word n-gram of a document is hashed and joined to the template positions with the same n-gram. Each pair votes for
a *diagonal*: the document position minus the template position. An exact copy puts all its votes on one diagonal, and
each inserted or deleted word shifts later votes to an adjacent one. Neighbouring diagonals are therefore merged, and
the span of each peak is verified by its word-level edit distance from the template.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    first,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from lotcast.llm.corpus import WORD_PATTERN, lower_ascii, text_key, sanitize_text
from lotcast.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from lotcast.operators.columns import with_columns_evaluated_once

# Templates are broadcast, and each distinct word in a template must be encoded as a unique character for comparison.
MAX_TEMPLATE_WORDS = 50_000

_DOCUMENT_COLUMNS = ("doc_id", "text_key", "n_words")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` for each document. Matches are in text order and may overlap.

    A match has ``first_word`` (zero-based), ``word_count``, ``template``, ``label`` and ``similarity``: 1 minus the
    ratio of word edits to template words. Null and empty texts have no words and no matches.
    Rows are deduplicated by id and text; other columns are ignored.

    Texts are scanned once. Each diagonal with a vote carries the passage that a match could span: the template length
    plus the maximum edit distance on each side. Shuffle size therefore grows with template length. Runtime is linear
    for very long texts, unless whole-stage code generation is disabled. Empty input returns no rows.
    """
    match_params = [
        _compute_match_params(template, gram_words) for template in templates
    ]
    if not 0 < sum(size for size, _, _ in match_params) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"A scan takes templates of 1 to {MAX_TEMPLATE_WORDS} words in all."
        )
    templates_df = _build_template_table(docs.sparkSession, templates, match_params)
    diagonals = _count_votes_by_diagonal(
        docs, templates_df, sorted({gram_size for _, gram_size, _ in match_params})
    )
    peaks = _merge_diagonals(
        diagonals, reach=max(max_edits for _, _, max_edits in match_params)
    )
    verified = _verify_matches(
        peaks.join(broadcast(templates_df.drop("max_edits")), "template_no", "left")
    )
    return (
        verified.groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_set("match")).alias("matches"))
        .drop("text_key")
    )


def _compute_match_params(
    template: LicenseTemplate, gram_words: int
) -> tuple[int, int, int]:
    """Return the template's word count, n-gram size and maximum edit distance."""
    size = len(re.findall(WORD_PATTERN, template.text.lower()))
    if not size or not 0.5 < template.min_similarity <= 1:
        raise ValueError(
            f"The template {template.name} needs words, and a similarity above 0.5 and up to 1."
        )
    max_edits = math.floor(size * (1 - template.min_similarity) + 1e-9)
    # Edits split a match into unchanged runs, and the longest run must contain a full n-gram.
    return size, min(gram_words, size // (max_edits + 1)), max_edits


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(WORD_PATTERN), 0)


def _encode_words_sql(words: str) -> str:
    """Encode each word as one character so ``levenshtein`` counts word edits. Words not in the template share one."""
    code_point = "256 + coalesce(array_position(template_words, word), 0)"
    return f"decode(unhex(array_join(transform({words}, word -> lpad(hex({code_point}), 4, '0')), '')), 'UTF-16BE')"


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    match_params: Sequence[tuple],
) -> DataFrame:
    rows = [
        struct(
            *map(
                lit,
                (template_no, template.name, template.label, template.text, *params),
            )
        )
        for template_no, (template, params) in enumerate(
            zip(templates, match_params, strict=True)
        )
    ]
    table = spark.range(0, 1, 1, 1).select(inline(array(*rows)))
    table = table.toDF(
        "template_no", "template", "label", "text", "size", "gram_size", "max_edits"
    )
    table = table.withColumn("template_words", _extract_words(col("text"))).drop("text")
    return table.withColumn("spelling", expr(_encode_words_sql("template_words")))


def _explode_ngrams(texts: DataFrame, gram_sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` to one row per position and n-gram size. Texts without words get rows with a null position."""
    hashes = ", ".join(
        f"{size}, xxhash64({size}, {', '.join(f'get(words, position + {offset})' for offset in range(size))})"
        for size in gram_sizes
    )
    positions = texts.selectExpr("*", "posexplode_outer(words) AS (position, word)")
    return positions.selectExpr("*", f"stack({len(gram_sizes)}, {hashes}) AS (k, gram)")


def _count_votes_by_diagonal(
    docs: DataFrame, templates_df: DataFrame, gram_sizes: Sequence[int]
) -> DataFrame:
    """Collect votes and the passage per document, template and diagonal, keeping the first n-gram even if unmatched."""
    template_ngrams = (
        _explode_ngrams(
            templates_df.withColumnRenamed("template_words", "words"), gram_sizes
        )
        .filter("k = gram_size AND position + k <= size")
        .selectExpr("gram", "template_no", "size", "max_edits", "position AS place")
    )
    texts = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        _extract_words(sanitize_text()).alias("words"),
    )
    start = "greatest(position - place - max_edits, 0)"
    end = "position - place + size + max_edits"
    votes = (
        _explode_ngrams(texts, gram_sizes)
        .join(broadcast(template_ngrams), "gram", "left")
        .filter(
            f"template_no IS NOT NULL OR (coalesce(position, 0) = 0 AND k = {gram_sizes[0]})"
        )
        .selectExpr(
            "doc_id",
            "text_key",
            "bigint(size(words)) AS n_words",
            "template_no",
            "max_edits",
            "position - place AS diagonal",
            "place",
            f"{start} AS passage_start",
            f"slice(words, {start} + 1, {end} - {start}) AS passage",
        )
    )
    return votes.groupBy(
        *_DOCUMENT_COLUMNS, "template_no", "max_edits", "diagonal", "passage_start"
    ).agg(
        collect_set(struct("diagonal", "place")).alias("votes"),
        first("passage").alias("passage"),
    )


def _merge_diagonals(diagonals: DataFrame, reach: int) -> DataFrame:
    """Merge each neighbourhood's votes into the diagonal with the most votes, and set the others' votes to null."""
    neighbour_window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "template_no")
        .orderBy("diagonal")
        .rangeBetween(-reach, reach)
    )
    rank_struct = expr(
        "named_struct('weakness', -size(votes), 'diagonal', diagonal, 'votes', votes)"
    )
    return (
        diagonals.repartition("doc_id", "text_key")
        .withColumn("near", collect_list(rank_struct).over(neighbour_window))
        .withColumn(
            "near",
            expr("filter(near, other -> abs(other.diagonal - diagonal) <= max_edits)"),
        )
        .withColumn(
            "votes",
            expr("if(array_min(near).diagonal = diagonal, flatten(near.votes), NULL)"),
        )
    )


def _verify_matches(peaks: DataFrame) -> DataFrame:
    """Add ``match``, which is null unless the candidate span is within the template's maximum edit distance."""
    # Each edit invalidates at most gram_size n-grams, so a peak with fewer votes can't be a match.
    has_enough_votes = "size(votes) >= size - gram_size + 1 - gram_size * max_edits"
    anchor_sql = "struct({}v.place, abs(v.diagonal - diagonal), v.diagonal - passage_start + v.place AS at, v.place AS to)"
    # The outermost votes align passage position ``at`` with template position ``to``.
    anchors = {
        "found": _encode_words_sql("passage"),
        "head": f"array_min(transform(votes, v -> {anchor_sql.format('')}))",
        "tail": f"array_min(transform(votes, v -> {anchor_sql.format('-')}))",
    }
    extensions = {
        "backward": _candidate_lengths_sql(
            "reverse(left(found, head.at))", "reverse(left(spelling, head.to))"
        ),
        "forward": _candidate_lengths_sql(
            "substr(found, tail.at + 1)", "substr(spelling, tail.to + 1)"
        ),
    }
    span_sql = """struct(
        levenshtein(substr(found, head.at - b.words + 1, tail.at - head.at + b.words + f.words), spelling) AS edits,
        b.shift + f.shift AS shift,
        passage_start + head.at - b.words AS first_word,
        tail.at - head.at + b.words + f.words AS word_count
    )"""
    best_span = {
        "best": f"array_min(flatten(transform(backward, b -> transform(forward, f -> {span_sql}))))"
    }
    for step in (anchors, extensions, best_span):
        peaks = with_columns_evaluated_once(
            peaks,
            {
                name: expr(f"if({has_enough_votes}, {sql}, NULL)")
                for name, sql in step.items()
            },
        )
    match = struct(
        expr("bigint(best.first_word) AS first_word"),
        expr("bigint(best.word_count) AS word_count"),
        "template",
        "label",
        expr("1 - best.edits / size AS similarity"),
    )
    return peaks.withColumn("match", when(expr("best.edits <= max_edits"), match))


def _candidate_lengths_sql(source: str, target: str) -> str:
    """Build SQL for candidate prefix lengths of ``source``: the length of ``target``, and the best-matching length.

    The two differ by ``shift`` when words were inserted or deleted beyond the outermost votes.
    """
    target_length = f"length({target})"
    max_shift = f"least(length({target}), max_edits)"
    prefix_length = f"least({target_length} + shift, length({source}))"
    cost = f"struct(levenshtein(left({source}, {prefix_length}), {target}), abs(shift), shift AS best)"
    best_shift = f"array_min(transform(sequence(-{max_shift}, {max_shift}), shift -> {cost})).best"
    return f"transform(array_distinct(array(0, {best_shift})), shift -> struct({prefix_length} AS words, abs(shift) AS shift))"
