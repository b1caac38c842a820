"""Stretches in which the collection schedule brought nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hours from one scheduled run to the next.
RUN_HOURS = 6


def collection_outages(payloads: DataFrame, rejected: DataFrame, hours: int = RUN_HOURS) -> DataFrame:
    """Neighbouring successful runs with at least one due run missing between them.

    A run is all ``payloads`` of one collection time; it failed if any of them is ``rejected``.
    ``missed_runs`` is the time between the two in scheduled runs, rounded half up, less one;
    ``failed_runs`` counts the runs between them that did start. Time before the first and after
    the last success gives no row.

    Runs are put in order month by month. Only a summary of each month crosses months.
    """
    failures = rejected.select("collected_at").distinct().withColumn("failed", F.lit(True))
    runs = payloads.where(F.col("collected_at").isNotNull()).select("collected_at").distinct()
    runs = runs.join(failures, "collected_at", "left").withColumn("month", F.trunc("collected_at", "month"))
    inside = Window.partitionBy("month").orderBy("collected_at")
    runs = runs.withColumn("seen", F.count("failed").over(inside))  # failed runs of the month so far
    good = F.when(F.col("failed").isNull(), F.struct("collected_at", "seen"))
    months = runs.groupBy("month").agg(F.count("failed").alias("n_failed"), F.max(good).alias("last"))

    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # a row for each month
    months = months.withColumn("ahead", F.coalesce(F.sum("n_failed").over(earlier), F.lit(0)))
    last = F.when(F.col("last").isNotNull(), F.struct(F.col("last.collected_at").alias("at"), (F.col("last.seen") + F.col("ahead")).alias("seen")))
    months = months.withColumn("last", last).select("month", "ahead", F.last("last", ignorenulls=True).over(earlier).alias("before"))

    successes = runs.where("failed is null").join(F.broadcast(months), "month")
    successes = successes.withColumn("run", F.struct(F.col("collected_at").alias("at"), (F.col("seen") + F.col("ahead")).alias("seen")))
    pairs = successes.withColumn("before", F.coalesce(F.lag("run").over(inside), "before"))
    apart = F.timestamp_diff("MICROSECOND", F.col("before.at"), F.col("run.at"))
    due = F.lit(hours * 3_600_000_000)
    missed = F.floor((2 * apart + due) / (2 * due)).cast("bigint") - 1
    return pairs.select(
        F.col("before.at").alias("last_success"), F.col("run.at").alias("next_success"),
        missed.alias("missed_runs"), (F.col("run.seen") - F.col("before.seen")).alias("failed_runs"),
    ).where("missed_runs >= 1")
