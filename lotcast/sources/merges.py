"""Copy-on-write merges for partitioned tables: join the changes with the affected partitions and rewrite them.

Merges are idempotent, so they can safely be retried after a failure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotcast.operators.latest import get_latest_records
from lotcast.session import cached
from lotcast.sources.table import Table


def upsert(
    table: Table, source_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Upsert rows into the table, keeping the record with the greatest ``order_by`` values for each key.

    The result is independent of merge order, and nothing is written if there are no new or newer records. A row's
    partition must be determined by its keys.
    """
    source_df = get_latest_records(source_df, keys, order_by)
    table.resume()
    if not table.exists():
        table.write(source_df)
        return
    version_exprs = (
        f"struct({', '.join(keys)}) AS _key",
        f"struct({', '.join(order_by)}) AS _version",
    )
    with cached(source_df):
        target_df = (
            table.rows(table.partitions_of(source_df))
            .selectExpr(*version_exprs)
            .alias("stored")
        )
        is_stale = expr(
            "stored._key = offered._key AND stored._version >= offered._version"
        )
        updates_df = (
            source_df.selectExpr("*", *version_exprs)
            .alias("offered")
            .join(target_df, is_stale, "left_anti")
        )
        with cached(updates_df.drop("_key", "_version")) as updates_df:
            if partitions := table.partitions_of(updates_df):
                table.replace(
                    partitions,
                    get_latest_records(
                        table.rows(partitions).unionByName(updates_df), keys, order_by
                    ),
                )


def replace_by_keys(table: Table, keys: DataFrame, source_df: DataFrame) -> None:
    """Delete rows that match ``keys`` on all of its columns, and insert ``source_df``, the new rows for those keys."""
    if partitions := table.partitions_of(keys):
        table.replace(
            partitions,
            table.rows(partitions)
            .join(keys, keys.columns, "left_anti")
            .unionByName(source_df),
        )
