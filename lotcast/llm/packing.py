"""Pack tokenized documents into fixed-length training sequences.

Documents are split into pieces that fit in a sequence. Only the histogram of piece lengths is collected to build the
packing plan. Each piece is then joined to the plan by its length and its rank among pieces of that length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64

from lotcast.llm.joins import broadcast_if_small
from lotcast.llm.pack_plan import Placement, plan_packs
from lotcast.session import staged

SEQUENCE_LENGTH = 1_024

_PIECES_PER_SALT_BUCKET = 250
_MAX_SALT_BUCKETS = 1 << 20


def pack(
    tokenized: DataFrame, capacity: int = SEQUENCE_LENGTH, max_padding: float = 0.005
) -> DataFrame:
    """Pack the output of :func:`~lotcast.llm.tokens.tokenize`, assigning every token to exactly one piece.

    Returns one row per piece with ``doc_id``, ``doc_tokens``, its ``start`` and ``length`` in the document, ``ids``,
    ``sequence_id`` and ``offset``. Documents are split every ``capacity`` tokens, and elsewhere only to keep the
    padding ratio within ``max_padding``. Duplicate rows and rows with a null id are packed like any other. Pieces of
    equal length are ranked by hash, so the result is deterministic across clusters. Other columns are ignored, and
    empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence has to hold at least one token.")
    pieces = staged(_split_into_pieces(tokenized, capacity))
    histogram = dict(pieces.groupBy("piece_length").count().collect())
    placements = np.array(
        plan_packs(histogram, capacity, max_padding), np.int64
    ).reshape(-1, len(Placement._fields))
    plan = tokenized.sparkSession.createDataFrame(
        pa.table(list(placements.T), list(Placement._fields))
    )
    joined = _rank_within_length(pieces, histogram).join(
        broadcast_if_small(plan), "piece_length"
    )
    return joined.filter("rank >= first_rank AND rank < first_rank + count").selectExpr(
        "doc_id",
        "doc_tokens",
        "start + skip AS start",
        "length",
        "substring(ids, int(skip * id_bytes + 1), int(length * id_bytes)) AS ids",
        "first_sequence + rank - first_rank AS sequence_id",
        "offset",
    )


def assemble_sequences(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Return each ``sequence_id`` with its zero-padded ``ids`` and its pieces' ordered ``doc_ids`` and ``lengths``.

    The lengths tell a trainer where to mask attention and reset position ids.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, doc_id, ids))) AS pieces"),
        expr("max(length(ids) DIV length) AS id_bytes"),
    )
    concat_ids_sql = (
        "aggregate(pieces, X'', (so_far, piece) -> concat(so_far, piece.ids))"
    )
    return grouped.selectExpr(
        "sequence_id",
        f"rpad({concat_ids_sql}, int({capacity} * id_bytes), X'00') AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    piece_ids_sql = (
        f"substring(ids, int(start * id_bytes + 1), int({capacity} * id_bytes))"
    )
    pieces_sql = f"transform(sequence(0L, doc_tokens - 1, {capacity}), start -> struct(start, {piece_ids_sql}))"
    return (
        tokenized.selectExpr(
            "doc_id", "doc_tokens", "ids", "length(ids) DIV doc_tokens AS id_bytes"
        )
        .selectExpr(
            "doc_id",
            "doc_tokens",
            "id_bytes",
            f"inline_outer({pieces_sql}) AS (start, ids)",
        )
        .withColumn("piece_length", expr(f"least(doc_tokens - start, {capacity})"))
        .withColumn("position", xxhash64("doc_id", "start", "ids"))
    )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Frequent lengths are salted across tasks to avoid skew."""
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    bucket_counts = pa.table(
        {
            "piece_length": lengths,
            "lanes": np.minimum(
                counts // _PIECES_PER_SALT_BUCKET + 1, _MAX_SALT_BUCKETS
            ),
        }
    )
    salted = pieces.join(
        broadcast(pieces.sparkSession.createDataFrame(bucket_counts)), "piece_length"
    )
    salted = salted.withColumn("lane", pmod("position", "lanes"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("piece_length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("piece_length", "lane")
        .count()
        .select("piece_length", "lane", preceding_count.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("piece_length", "lane").orderBy(
            "position", "doc_id", "start"
        )
    )
    numbered = salted.withColumn("within", row_number - 1).join(
        bucket_offsets, ["piece_length", "lane"]
    )
    return numbered.withColumn("rank", expr("before + within"))
