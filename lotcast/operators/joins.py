"""Skew-tolerant joins, and a substring join that avoids a cross join."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, collect_set

from lotcast.functions.clock import to_timestamp_literal

# Limit the ranges per filter, because a scan checks every range against every row group.
MAX_RANGES = 16

# Spark estimates size from the few bytes a key takes on disk, but a broadcast key takes about 100 bytes.
MAX_BROADCAST_KEYS = 100_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys`` with a left, inner, semi or anti join.

    Spark broadcasts the lookup only if its size is below the session's threshold. Otherwise both sides are
    shuffled, and adaptive query execution splits skewed partitions across tasks. That requires both sides to
    come directly from the join's own shuffle, which a lookup already grouped by ``keys`` would skip. Packing
    the join keys into a struct forces that shuffle.
    """
    join_keys = {"_key": f"struct({', '.join(keys)})"}
    if len(keys) > 1 and all(
        df.schema[key].dataType == lookup.schema[key].dataType for key in keys
    ):
        # Structs are slow to sort, so put their hash first. Equal keys only hash equally if their types match.
        join_keys = {"_key_hash": f"xxhash64({', '.join(keys)})"} | join_keys
    key_exprs = [f"{expr} AS {name}" for name, expr in join_keys.items()]
    value_cols = [name for name in lookup.columns if name not in keys]
    keyed_lookup = lookup.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    ).selectExpr(*key_exprs, *value_cols)
    return (
        df.selectExpr("*", *key_exprs)
        .join(keyed_lookup, list(join_keys), how)
        .drop(*join_keys)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose numeric ``key`` appears in ``keys_df``, which is read twice.

    A min/max filter on the key is also pushed down to the scan, so when few keys are requested, files and row
    groups outside their range are skipped.
    """
    min_key, max_key, key_count = keys_df.agg(
        F.min(key), F.max(key), approx_count_distinct(key)
    ).first()
    keys = keys_df.select(key).distinct()
    keys = keys.hint("merge") if key_count > MAX_BROADCAST_KEYS else keys
    return join_lookup(
        df.filter(col(key).between(min_key, max_key)), keys, [key], "left_semi"
    )


def merge_time_ranges(
    starts: Iterable[datetime], length: timedelta, max_ranges: int = MAX_RANGES
) -> list[tuple[str, str]]:
    """Return the SQL bounds of half-open ranges that cover ``length`` from each of ``starts``.

    Above ``max_ranges``, the ranges with the smallest gaps are merged, so the result also covers those gaps.
    """
    starts = sorted(set(starts))
    largest_gaps = sorted(
        pairwise(starts), key=lambda gap: gap[1] - gap[0], reverse=True
    )[: max_ranges - 1]
    bounds = sorted(
        [
            *starts[:1],
            *(
                bound
                for gap in largest_gaps
                if gap[1] - gap[0] > length
                for bound in gap
            ),
            *starts[-1:],
        ]
    )
    interval = f"INTERVAL '{length.total_seconds():f}' SECOND"
    ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return [
        (to_timestamp_literal(first), f"{to_timestamp_literal(last)} + {interval}")
        for first, last in ranges
    ]


def within_ranges(
    column: str,
    starts: Iterable[datetime],
    length: timedelta,
    max_ranges: int = MAX_RANGES,
) -> Column:
    """Build a predicate that matches the ranges from :func:`merge_time_ranges` and can be pushed down to the scan."""
    ranges = merge_time_ranges(starts, length, max_ranges)
    return F.expr(
        " OR ".join(
            f"{column} >= {start} AND {column} < {end}" for start, end in ranges
        )
        or "false"
    )


def find_substring_matches(
    texts: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Return the distinct ``(text_col, term_col)`` pairs where the term is an exact, non-empty substring of the text.

    Each distinct text is exploded into its substrings of every length found among the terms, and these are
    equi-joined to the terms. Cost scales with the sum of the text and term counts, not their product.
    """
    distinct_terms = terms.select(term_col).filter(f"{term_col} != ''").distinct()
    term_lengths = distinct_terms.agg(collect_set(F.length(term_col))).scalar()
    substrings = (
        texts.select(text_col)
        .distinct()
        .withColumn("_lengths", term_lengths)
        .selectExpr(text_col, "explode_outer(_lengths) AS _length")
        .filter(f"_length <= length({text_col})")
        .selectExpr(
            text_col,
            "_length",
            f"explode(sequence(1, length({text_col}) - _length + 1)) AS _start",
        )
        .selectExpr(text_col, f"substring({text_col}, _start, _length) AS {term_col}")
    )
    return join_lookup(substrings, distinct_terms, [term_col], "left_semi").distinct()
