"""Gap filling and half-hourly upsampling of sensor series, using linear interpolation over time.

Leading nulls are backfilled and trailing nulls are forward-filled. An all-null series stays null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lotcast.functions.clock import (
    HOUR_MICROS,
    SECOND_MICROS,
    SLOT_MICROS,
    SLOTS_PER_DAY,
    add_slots,
    ceil_step_sql,
    floor_step_sql,
)
from lotcast.functions.periods import ALL_TIME, Period, get_period_number
from lotcast.operators.joins import join_lookup
from lotcast.operators.series import with_nearest_non_null

DAYS_PER_BLOCK = 7
SLOTS_PER_BLOCK = DAYS_PER_BLOCK * SLOTS_PER_DAY


def _build_segment_exprs(columns: Sequence[str]) -> list[str]:
    """Build SQL for the linear segment between each column's non-null neighbours; constant if one is missing."""
    exprs = []
    for column in columns:
        start = f"{column}_micros_before"
        end = f"{column}_micros_after"
        exprs += [
            f"double(coalesce({column}_before, {column}_after)) AS _{column}_level",
            f"coalesce(double({column}_after) - {column}_before, 0) AS _{column}_rise",
            f"coalesce({start}, 0) AS _{column}_start",
            f"coalesce({end} - {start}, 1) AS _{column}_span",
            f"if({start} % {SECOND_MICROS} = 0 AND {end} % {SECOND_MICROS} = 0, {SECOND_MICROS}, 1) AS _{column}_unit",
        ]
    return exprs


def _interpolate_at(column: str, micros: str) -> Column:
    """Evaluate a column's linear segment at time ``micros``.

    With integer values and a single final division, integer and half-integer results are exact. Time is measured
    in seconds where that is lossless, which keeps the product within a double's 53 bits of precision.
    """
    level, rise, start, span, unit = (
        f"_{column}_{term}" for term in ("level", "rise", "start", "span", "unit")
    )
    return expr(
        f"{level} + {rise} * (({micros} - {start}) / {unit}) / ({span} / {unit}) AS {column}"
    )


def fill_gaps(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Fill nulls in ``columns``, casting them to double, and record the fill method in ``<column>_source``.

    The source is ``measured``, ``interpolated``, ``carried_forward``, ``carried_back`` or ``none``.
    """
    source_exprs = [
        f"""CASE WHEN {column} IS NOT NULL THEN 'measured'
                 WHEN {column}_before IS NULL THEN if({column}_after IS NULL, 'none', 'carried_back')
                 ELSE if({column}_after IS NULL, 'carried_forward', 'interpolated') END AS {column}_source"""
        for column in columns
    ]
    segments = with_nearest_non_null(df, keys, columns).selectExpr(
        *df.columns, "micros", *source_exprs, *_build_segment_exprs(columns)
    )
    output_cols = (
        _interpolate_at(name, "micros") if name in columns else name
        for name in df.columns
    )
    return segments.select(*output_cols, *(f"{column}_source" for column in columns))


def upsample(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    periods: Sequence[Period] = ALL_TIME,
    days: DataFrame | None = None,
) -> DataFrame:
    """Return one row of ``keys``, ``ts`` and ``columns`` per slot, from a series' first to its last row in each period.

    No slots are generated between periods, but interpolation still uses values across period boundaries.
    ``gap_hours`` is the time between the two input rows surrounding a slot, or 0 if the slot coincides with a row.
    Each input row emits the slots up to the next row, which avoids a grid join; long gaps are exploded in blocks.

    If ``days`` is given, as rows of ``keys`` and ``slot_date``, only blocks containing those days are emitted.
    Interpolation still uses all rows of ``df``, so this filter does not change the emitted values.
    """
    with_period = df.select(
        *keys, "ts", *columns, get_period_number("ts", periods).alias("period_no")
    )
    # period_no is never null, so its next non-null value always comes from the next row.
    next_micros = "period_no_micros_after"
    end_micros = f"if(period_no_after = period_no, {next_micros} - 1, micros)"
    segments = with_nearest_non_null(
        with_period, keys, [*columns, "period_no"]
    ).selectExpr(
        *keys,
        *_build_segment_exprs(columns),
        "micros",
        next_micros,
        f"if(period_no > 0, {ceil_step_sql('micros', SLOT_MICROS)}, NULL) AS _first",
        f"{floor_step_sql(end_micros, SLOT_MICROS)} AS _last",
    )
    block_starts = f"sequence({_block_start_sql('_first')}, _last, {SLOTS_PER_BLOCK})"
    blocks = segments.selectExpr(
        "*", f"explode(if(_first <= _last, {block_starts}, NULL)) AS _block"
    )
    if days is not None:
        day_block = _block_start_sql(f"bigint(unix_date(slot_date)) * {SLOTS_PER_DAY}")
        # Spark estimates the size of days from its much smaller source, and would always broadcast it without the hint.
        requested_blocks = (
            days.selectExpr(*keys, f"{day_block} AS _block")
            .distinct()
            .hint("shuffle_hash")
        )
        blocks = join_lookup(blocks, requested_blocks, [*keys, "_block"], "left_semi")
    block_slots = f"sequence(greatest(_block, _first), least(_block + {SLOTS_PER_BLOCK - 1}, _last))"
    slots = blocks.selectExpr("*", f"explode({block_slots}) AS _slot")
    return slots.select(
        *keys,
        add_slots("DATE '1970-01-01'", "_slot").alias("ts"),
        *(_interpolate_at(column, f"_slot * {SLOT_MICROS}") for column in columns),
        expr(
            f"if(_slot * {SLOT_MICROS} = micros, 0, ({next_micros} - micros) / {HOUR_MICROS}) AS gap_hours"
        ),
    )


def _block_start_sql(slot_no: str) -> str:
    return f"{slot_no} - pmod({slot_no}, {SLOTS_PER_BLOCK})"


def to_tenths(value: str) -> Column:
    """Scale a measure to tenths, so one-decimal values become integers and interpolate without floating-point error."""
    return expr(
        f"if(rint({value} * 10) / 10 = {value}, rint({value} * 10), {value} * 10)"
    )


def from_tenths(tenths: str) -> Column:
    """Convert tenths back to a one-decimal measure, rounding half to even. Adding zero normalizes -0.0 to 0.0."""
    return expr(f"rint({tenths}) / 10 + 0D")
