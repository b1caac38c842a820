"""Numbering rows in a global order without sending them through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.session import materialize

_PART_BITS = 33


def number_rows(rows: DataFrame, order_by: list, start: int = 1, name: str = "rn") -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... in ``order_by`` order, dense and unique.

    With an empty ``order_by`` the rows are numbered in the order they are stored, which
    saves the range sort when any order will do.

    A range sort puts earlier rows in lower partitions; each row's number is its
    partition's offset (a running total over one count per partition) plus its position
    inside the partition. The sorted rows are written once to the shared folder so the
    counting pass and the numbering pass see the same partitions. Only the table of
    per-partition counts, one row per partition, is broadcast.
    """
    ordered = rows.orderBy(*order_by) if order_by else rows
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ordered = materialize(ordered, "numbered")
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    in_part = F.col("_mid").bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.lit(start) + F.col("_offset") + in_part)
        .drop("_mid", "_part", "_offset")
    )
