"""Running totals over a whole table in a given order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.session import materialize


def with_running_total(df: DataFrame, name: str, order: list[str], amount: str | None = None, within: str | None = None) -> DataFrame:
    """``df`` with a column of what earlier rows add up to, from 0 on.

    Earlier means in ``order``, over the rows with the same ``within``, or over all. What is
    added is the column ``amount``, or 1 for each row, which numbers the rows. The rows are
    dealt to sorted ranges and written once, so that each row keeps its range; the totals of
    the ranges, a row for each, are added up apart. Rows that tie in ``order`` come in any
    order, but each in one place.
    """
    size = F.col(amount) if amount else F.lit(1)
    groups = [within] if within else []
    cut = df.withColumn("_size", size.cast("long")).repartitionByRange(*order)
    ranges = materialize(cut.withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = ranges.groupBy(*groups, "_range").agg(F.sum("_size").alias("_total"))
    ahead = ahead.select(*groups, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_ahead") + F.coalesce(F.sum("_size").over(inside), F.lit(0))
    return ranges.join(ahead, [*groups, "_range"]).withColumn(name, total).drop("_size", "_range", "_ahead")
