"""Report 2 kept current while stored rows arrive as a stream.

A streaming aggregation per pair holds exact decimal sums, non-null counts and extremes
in Spark's state store (checkpointed); each micro-batch emits the pairs it changed, with
the report columns computed from the state, so batch boundaries never change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from cambio import settings
from cambio.streaming.state import read_all, write_batch

UPDATES = "pair_statistics"


def _report_columns(state: DataFrame, places: int = settings.REPORT_PLACES) -> DataFrame:
    def mean(s: str, n: str):
        return F.round(F.try_divide(F.col(s), F.col(n)), places)

    return state.select(
        "pair",
        F.col("n_quotes"),
        mean("_sum_bid", "_n_bid").cast(DecimalType(18, 4)).alias("avg_bid"),
        F.round("_min_bid", places).cast(DecimalType(18, 4)).alias("min_bid"),
        F.round("_max_bid", places).cast(DecimalType(18, 4)).alias("max_bid"),
        mean("_sum_pct", "_n_pct").cast(DecimalType(8, 4)).alias("avg_pct_change"),
    )


def start_pair_statistics_stream(history: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Start the running per-pair statistics over a stream of stored rows."""
    state = history.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.sum("bid").alias("_sum_bid"),
        F.count("bid").alias("_n_bid"),
        F.min("bid").alias("_min_bid"),
        F.max("bid").alias("_max_bid"),
        F.sum("pct_change").alias("_sum_pct"),
        F.count("pct_change").alias("_n_pct"),
    )
    return (
        _report_columns(state)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, root, UPDATES, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_statistics(spark, root: str) -> DataFrame:
    """Each pair's most recently emitted statistics."""
    rows = read_all(spark, root, UPDATES)
    latest = rows.groupBy("pair").agg(F.max_by(F.struct(*[c for c in rows.columns if c not in ("pair", "batch")]), "batch").alias("_r"))
    return latest.select("pair", "_r.*")
