"""Window calculations over series of any length.

A window partitioned by site or station puts a whole series into one task. These operators split each series into
chunks of a few weeks, do the row-level work within each chunk, and exchange only a small, fixed number of values
per chunk. Results match those of a single window over the series.

A series is the set of rows with the same ``keys``. Keys must be non-null, and ``ts`` must be unique within a series.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lotcast.functions.clock import to_epoch_micros
from lotcast.session import repartition_across_cluster

CHUNK_DAYS = 32


def _time_chunk() -> Column:
    # A non-nullable chunk ID stops joins from adding a null filter to one branch, so both branches reuse one shuffle.
    return expr(f"coalesce(unix_date(to_date(ts)) DIV {CHUNK_DAYS}, 0)")


def _join_chunk_values(
    df: DataFrame, chunk_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # A shuffled hash join preserves the partitioning the windows need, and its build side is one small row per chunk.
    return df.join(chunk_values.hint("shuffle_hash"), [*keys, "_chunk"])


def apply_chunked_window(
    df: DataFrame,
    keys: Sequence[str],
    max_offset: int,
    transform: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, window_spec)``, which may look at most ``max_offset`` rows before or after each row.

    ``window_spec`` is the SQL inside ``OVER (...)``, and ``transform`` adds or replaces columns using lag and lead
    over it. Interior rows are computed within their chunk. The few rows near a chunk boundary are recomputed
    together with the boundary rows of the other chunks.
    """
    partition_cols = ", ".join(keys)
    chunk_window = f"PARTITION BY {partition_cols}, _chunk ORDER BY ts"
    row_number = f"row_number() OVER ({chunk_window})"
    chunk_size = f"count(*) OVER ({chunk_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    boundary_distance = (
        f"least({row_number} - 1, {chunk_size} - {row_number}) AS _depth"
    )
    chunked = df.withColumn("_chunk", _time_chunk()).selectExpr("*", boundary_distance)
    interior_rows = transform(chunked, chunk_window).filter(f"_depth >= {max_offset}")
    boundary_rows = transform(
        chunked.filter(f"_depth < {2 * max_offset}"),
        f"PARTITION BY {partition_cols} ORDER BY ts",
    )
    return interior_rows.union(boundary_rows.filter(f"_depth < {max_offset}")).drop(
        "_chunk", "_depth"
    )


def with_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the next event's ``time_col``, or null. Timestamps must be unique within a series.

    Events can be dense, so chunks are hourly. Only each hour's first and last rows enter the cross-hour window.
    """
    partition_cols = ", ".join(keys)
    hour_chunk = f"unix_date(to_date({time_col})) * 24 + hour({time_col})"
    hour_window = (
        f"OVER (PARTITION BY {partition_cols}, {hour_chunk} ORDER BY {time_col})"
    )
    boundary_window = f"OVER (PARTITION BY {partition_cols}, if(_next IS NULL OR _is_first, NULL, {hour_chunk}) ORDER BY {time_col})"
    with_next = df.selectExpr(
        "*",
        f"lead({time_col}) {hour_window} AS _next",
        f"row_number() {hour_window} = 1 AS _is_first",
    )
    return with_next.selectExpr(
        *df.columns,
        f"coalesce(_next, lead({time_col}) {boundary_window}) AS {output_col}",
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, str],
    order_by: str = "ts",
    chunk: Column | None = None,
) -> DataFrame:
    """Add the running total ``<name>_so_far`` and series total ``<name>_in_all`` per SQL expression in ``amounts``.

    Ordering by anything other than time requires a custom ``chunk``: a non-null number, non-decreasing in ``order_by``.
    """
    partition_cols = ", ".join(keys)
    chunked = df.withColumn("_chunk", _time_chunk() if chunk is None else chunk)
    preceding_window = f"PARTITION BY {partition_cols} ORDER BY _chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    series_window = f"PARTITION BY {partition_cols} ORDER BY _chunk ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    chunk_offsets = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*(expr(f"sum({amount}) AS _{name}") for name, amount in amounts.items()))
        .selectExpr(
            *keys,
            "_chunk",
            *(
                f"coalesce(sum(_{name}) OVER ({preceding_window}), 0) AS _{name}_before"
                for name in amounts
            ),
            *(
                f"sum(_{name}) OVER ({series_window}) AS {name}_in_all"
                for name in amounts
            ),
        )
    )
    running_window = f"PARTITION BY {partition_cols}, _chunk ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return _join_chunk_values(chunked, chunk_offsets, keys).selectExpr(
        *df.columns,
        *(
            f"_{name}_before + sum({amount}) OVER ({running_window}) AS {name}_so_far"
            for name, amount in amounts.items()
        ),
        *(f"{name}_in_all" for name in amounts),
    )


def with_nearest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    chunk: Column | None = None,
) -> DataFrame:
    """Add each column's previous and next non-null values, with no limit on distance.

    ``<column>_before`` is the nearest at or before the row and ``<column>_after`` the nearest strictly after it, or
    null. Their timestamps are ``<column>_micros_before`` and ``<column>_micros_after``; the row's own is ``micros``.

    ``df`` is computed only once if it has no columns besides ``keys``, ``ts`` and ``columns``. A dense series needs a
    finer-grained ``chunk``: a non-null number, non-decreasing in ``ts``.
    """
    partition_cols = ", ".join(keys)
    chunk = _time_chunk() if chunk is None else chunk
    chunked = repartition_across_cluster(
        df.withColumns({"micros": to_epoch_micros("ts"), "_chunk": chunk}),
        *keys,
        "_chunk",
    )
    series_window = f"PARTITION BY {partition_cols} ORDER BY _chunk"
    chunk_window = f"PARTITION BY {partition_cols}, _chunk ORDER BY micros"

    # Keep values and timestamps in separate columns, which windows process twice as fast as structs.
    boundary_aggs = []
    cross_chunk_exprs = []
    in_chunk_exprs = []
    nearest_exprs = []
    for column in columns:
        non_null_micros = f"if({column} IS NOT NULL, micros, NULL)"
        for name, value in ((column, column), (f"{column}_micros", non_null_micros)):
            boundary_aggs += [
                expr(f"min_by({value}, {non_null_micros}) AS _{name}_first"),
                expr(f"max_by({value}, {non_null_micros}) AS _{name}_last"),
            ]
            cross_chunk_exprs += [
                f"lag(_{name}_last) IGNORE NULLS OVER ({series_window}) AS _{name}_earlier",
                f"lead(_{name}_first) IGNORE NULLS OVER ({series_window}) AS _{name}_later",
            ]
            in_chunk_exprs += [
                f"last({value}) IGNORE NULLS OVER ({chunk_window} ROWS UNBOUNDED PRECEDING) AS _{name}_before",
                f"lead({value}) IGNORE NULLS OVER ({chunk_window}) AS _{name}_after",
            ]
            nearest_exprs += [
                f"coalesce(_{name}_before, _{name}_earlier) AS {name}_before",
                f"coalesce(_{name}_after, _{name}_later) AS {name}_after",
            ]

    chunk_values = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*boundary_aggs)
        .selectExpr(*keys, "_chunk", *cross_chunk_exprs)
    )
    joined = _join_chunk_values(
        chunked.selectExpr("*", *in_chunk_exprs), chunk_values, keys
    )
    return joined.selectExpr(*df.columns, "micros", *nearest_exprs)
