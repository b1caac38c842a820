"""The stored history as a star for a data warehouse: a pair dimension and quote facts.

Both are Parquet tables that only grow. A pair keeps its key for ever. When its name or source
changes, the dimension gets another row with the same key, and the newest row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.functions.quotes import pair_code
from cambio.operators.numbering import number_rows
from cambio.schemas import HISTORY, HISTORY_COLUMNS
from cambio.session import materialize, path_exists, small_side

PAIR_SCHEMA = "pair string, pair_key bigint, name string, source string, version bigint"
MEASURES = [x for x in HISTORY_COLUMNS if x not in ("id", "pair", "name")]
FACT_SCHEMA = "id bigint, pair_key bigint, date_key int, " + ", ".join(f"{x} {HISTORY[x].dataType.simpleString()}" for x in MEASURES)


def described_pairs(history: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every pair of the history with its newest name and its source, null where there is none."""
    named = F.when(F.col("name").isNotNull(), F.struct("id", "name"))
    pairs = history.groupBy("pair").agg(F.max(named)["name"].alias("name"))
    sources = instruments.groupBy(pair_code(F.col("symbol")).alias("pair")).agg(F.min("source").alias("source"))  # fx first
    return pairs.join(sources, "pair", "left")


class Warehouse:
    """The tables ``pairs`` and ``quotes`` below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.pairs_path, self.quotes_path = spark, f"{root}/pairs", f"{root}/quotes"

    def _read(self, path: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def pairs(self) -> DataFrame:
        """The pair dimension: ``pair``, ``pair_key``, ``name``, ``source`` and the row's ``version``."""
        newest = F.max(F.struct("version", "pair_key", "name", "source")).alias("row")
        found = self._read(self.pairs_path, PAIR_SCHEMA).groupBy("pair").agg(newest)
        return found.select("pair", "row.pair_key", "row.name", "row.source", "row.version")

    def quotes(self) -> DataFrame:
        """The quote facts, which refer to pairs by ``pair_key`` and to days by ``date_key``."""
        return self._read(self.quotes_path, FACT_SCHEMA)

    def load(self, history: DataFrame, instruments: DataFrame) -> None:
        """Add what the warehouse doesn't have yet. Loading the same history again adds nothing.

        The dimension is written first, so a load that stopped halfway can simply be repeated.
        """
        known = self.pairs().select("pair", "pair_key", "version", F.struct("name", "source").alias("old"))
        rows = materialize(described_pairs(history, instruments).join(known, "pair", "left"), "pairs")
        last = rows.agg(F.max("pair_key")).first()[0] or 0
        new = number_rows(rows.where("pair_key is null").drop("pair_key"), [F.col("pair")], start=last + 1, name="pair_key")
        changed = rows.where(F.col("pair_key").isNotNull() & ~F.struct("name", "source").eqNullSafe(F.col("old")))
        version = (F.coalesce("version", F.lit(0)) + 1).alias("version")
        changes = new.unionByName(changed).select("pair", F.col("pair_key").cast("bigint"), "name", "source", version)
        changes.write.mode("append").parquet(self.pairs_path)

        day = F.col("source_ts")
        date_key = (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).alias("date_key")
        missing = history.join(self.quotes().select("id"), "id", "left_anti")
        keyed = missing.join(small_side(self.pairs().select("pair", "pair_key")), "pair")
        facts = keyed.select("id", "pair_key", date_key, *MEASURES)
        facts.sortWithinPartitions("date_key", "pair_key").write.mode("append").parquet(self.quotes_path)

    def read(self) -> DataFrame:
        """Every fact with the pair, name and source that its key leads to."""
        return self.quotes().join(small_side(self.pairs().drop("version")), "pair_key")
