"""Corrected prices: quotes that were collected again later with another price.

The history is append-only, so a correction never rewrites a stored file. Each one is a row of a
log, and reading the history through ``RevisedHistory`` puts the newest correction of a row in
its place. A correction is committed as a whole with the append to the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.schemas import HISTORY, HISTORY_COLUMNS
from cambio.session import materialize, path_exists, small_side
from cambio.sources.history import HistoryTable

#: What a stored row takes from its revision.
REVISED = ["high", "low", "abs_change", "pct_change", "bid", "ask", "spread", "trend"]
LOG_SCHEMA = ", ".join([
    "id bigint, pair string, source_ts timestamp_ntz, old_bid decimal(18,6), old_ask decimal(18,6), revised_at timestamp_ntz",
    *(f"{name} {HISTORY[name].dataType.simpleString()}" for name in REVISED),
])


def latest_revisions(conformed: DataFrame, failed: DataFrame) -> DataFrame:
    """Of each pair and source time, the cleaned row that was collected last.

    Rows of failed collections and rows without a source or collection time don't count.
    """
    rows = conformed.where(F.col("source_ts").isNotNull() & F.col("collected_at").isNotNull())
    rows = rows.join(failed.select("collected_at"), "collected_at", "left_anti")
    best = F.max(F.struct("collected_at", *REVISED)).alias("best")
    found = rows.groupBy("pair", "source_ts").agg(best)
    return found.select("pair", "source_ts", F.col("best.collected_at").alias("revised_at"), *[f"best.{x}" for x in REVISED])


class RevisedHistory:
    """A history table together with the log of its corrections at ``log_path``."""

    def __init__(self, table: HistoryTable, log_path: str):
        self.table, self.log_path = table, log_path

    def log(self) -> DataFrame:
        """All corrections so far, with the values that each one gave the row ``id``."""
        spark = self.table.spark
        if not path_exists(spark, self.log_path):
            return spark.createDataFrame([], LOG_SCHEMA)
        return spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def _current(self) -> DataFrame:
        newest = Window.partitionBy("id").orderBy(F.desc("revised_at"))
        log = self.log().withColumn("n", F.row_number().over(newest)).where("n = 1")
        log = small_side(log.select("id", "revised_at", F.struct(*REVISED).alias("new")))
        rows = self.table.read().join(log, "id", "left")
        values = {x: F.when(F.col("new").isNull(), F.col(x)).otherwise(F.col(f"new.{x}")) for x in REVISED}
        return rows.withColumns(values).select(*HISTORY_COLUMNS, "revised_at")

    def read(self) -> DataFrame:
        """The history with every corrected row as its newest correction has it."""
        return self._current().drop("revised_at")

    def apply(self, conformed: DataFrame, failed: DataFrame) -> DataFrame:
        """Correct the rows whose bid or ask was collected again, later, with another value.

        Appends the changes to the log and returns them. Applying the same rows again, or
        older ones, changes nothing.
        """
        news = latest_revisions(conformed, failed)
        news = news.select("pair", "source_ts", F.col("revised_at").alias("again_at"), F.struct(*REVISED).alias("new"))
        found = self._current().join(news, ["pair", "source_ts"])
        later = F.col("again_at") > F.greatest("collected_at", "revised_at")
        later &= F.col("collected_at").isNotNull()
        same = F.col("bid").eqNullSafe(F.col("new.bid")) & F.col("ask").eqNullSafe(F.col("new.ask"))
        changes = found.where(later & ~same).select(
            "id", "pair", "source_ts", F.col("bid").alias("old_bid"), F.col("ask").alias("old_ask"),
            F.col("again_at").alias("revised_at"), "new.*",
        )
        changes = materialize(changes, "price-revisions")
        changes.write.mode("append").parquet(self.log_path)
        return changes
