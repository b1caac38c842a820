"""Work on what loads left behind: an audit against a replay, failed collections, price alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambio.operators.load import first_collection_per_key, stored_keys
from cambio.plans.loading import LoadResult, append_new_rows
from cambio.schemas import STORED_COLUMNS
from cambio.session import materialize, small_side
from cambio.sources.history import HistoryTable

#: A newly stored quote raises an alert beyond this change, in percentage points.
ALERT_POINTS = 3


def replay_differences(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """Where the stored history and a replay of what was landed disagree, a row for each.

    ``missing`` quotes are only in the replay, ``unexplained`` ones only stored, and ``changed``
    ones have another bid. Rows match by pair and source time; stored rows without a source
    time match nothing and are unexplained.
    """
    old = stored.select("pair", "source_ts", "id", F.col("bid").alias("stored_bid"))
    new = replayed.select("pair", "source_ts", F.lit(True).alias("new"), F.col("bid").alias("replayed_bid"))
    timed = old.where(F.col("source_ts").isNotNull()).join(new, ["pair", "source_ts"], "full_outer")
    status = (
        F.when(F.col("id").isNull(), "missing")
        .when(F.col("new").isNull(), "unexplained")
        .when(~F.col("stored_bid").eqNullSafe(F.col("replayed_bid")), "changed")
    )
    untimed = old.where(F.col("source_ts").isNull()).withColumn("status", F.lit("unexplained"))
    found = timed.withColumn("status", status).where(F.col("status").isNotNull()).drop("new")
    found = found.unionByName(untimed, allowMissingColumns=True)
    return found.select("status", "pair", "source_ts", "id", "stored_bid", "replayed_bid")


@dataclass
class Salvage:
    """What became of the cleaned rows of failed collections."""

    recovered: LoadResult  # rows stored after all
    quarantined: DataFrame  # rows that break a storage rule, with their violation


def salvage_failed_collections(table: HistoryTable, load: LoadResult) -> Salvage:
    """Store the good rows of the collections that a load refused.

    Rows that break a storage rule are written to a quarantine and never stored. Of the others
    the earliest collection of each pair and source time counts, and only if that quote isn't
    stored by now. Rows without a source time are all stored.
    """
    failed = load.failed.select(F.col("collected_at").alias("failed_at")).distinct()
    rows = load.conformed.join(failed, F.col("collected_at").eqNullSafe(F.col("failed_at")), "left_semi")
    rows = materialize(rows, "refused-quotes")
    quarantined = materialize(rows.where(F.col("violation").isNotNull()), "quarantined-quotes")
    good = rows.where(F.col("violation").isNull())
    # Few quotes are refused, so the history is cut to their keys where it is read.
    wanted = small_side(good.where(F.col("source_ts").isNotNull()).select("pair", "source_ts").distinct())
    stored = table.read().join(wanted, ["pair", "source_ts"], "left_semi")
    new_rows = first_collection_per_key(good, stored=stored_keys(stored)).select(*STORED_COLUMNS)
    base, inserted = append_new_rows(table, new_rows, known_id=load.last_id)
    return Salvage(LoadResult(table, base, inserted, load.failed), quarantined)


def price_move_alerts(new_rows: DataFrame, points: float = ALERT_POINTS) -> DataFrame:
    """Pairs and collections whose newly stored quotes changed by more than ``points``.

    ``top_change`` is the change furthest from zero, the positive one of two that are equally
    far. Changes of exactly ``points`` and missing ones raise nothing.
    """
    change = F.col("pct_change")
    moves = new_rows.where(F.abs(change) > F.lit(points))
    return moves.groupBy("pair", "collected_at").agg(
        F.count(F.lit(1)).alias("n_moves"), F.max_by(change, F.struct(F.abs(change), change)).alias("top_change")
    )
