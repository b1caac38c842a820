"""A one-row-per-pair table of the latest quote, kept current by merging new rows.

The snapshot is small (one row per pair), so each merge rewrites it as a new version
folder: the previous version and the newly stored rows are unioned and the best row of
every pair is kept. A row is never replaced by an older one because the choice is a
maximum over the same ordering every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["pair", "bid", "pct_change", "trend", "source_ts", "collected_at", "from_load"]


def _candidates(rows: DataFrame, from_load: bool) -> DataFrame:
    return rows.where(F.col("collected_at").isNotNull()).select(
        "id", *SNAPSHOT_COLUMNS[:-1], F.lit(from_load).alias("from_load")
    )


def best_per_pair(candidates: DataFrame) -> DataFrame:
    """The best candidate of each pair, with its id.

    Order: greatest collection time, then greatest source time (null lowest), then a row
    from the load before a stored one, then the largest id. A maximum over one struct in
    that order is an aggregate with a partial step before the shuffle, so a pair holding
    a large share of the rows sends one row per map task.
    """
    best = F.max(
        F.struct(
            F.col("collected_at").alias("k1"),
            F.col("source_ts").alias("k2"),
            F.col("from_load").alias("k3"),
            F.col("id").alias("k4"),
            *[F.col(c) for c in SNAPSHOT_COLUMNS if c != "pair"],
        )
    ).alias("_best")
    return candidates.groupBy("pair").agg(best).select(
        "pair",
        F.col("_best.k4").alias("id"),
        *[F.col(f"_best.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "pair"],
    )


class LatestSnapshot:
    """Versioned snapshot folders under ``root``; the highest version is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.version = 0

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._path(self.version))

    def initialise(self, stored: DataFrame) -> "LatestSnapshot":
        """Build version 1 from the stored history; its ids break ties."""
        self._write(best_per_pair(_candidates(stored, False)), 1)
        return self

    def _write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._path(version))
        self.version = version

    def merge(self, new_rows: DataFrame) -> "LatestSnapshot":
        """Upsert newly stored rows (with their ids): update a pair or insert it."""
        current = self.read().select("id", *SNAPSHOT_COLUMNS)
        cands = current.unionByName(_candidates(new_rows, True))
        self._write(best_per_pair(cands), self.version + 1)
        return self

    def current(self) -> DataFrame:
        """The snapshot rows without the tie-breaking id."""
        return self.read().select(*SNAPSHOT_COLUMNS)
