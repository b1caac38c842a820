"""Coercion of cleaned quotes to the stored schema, and the storage rules a load enforces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio import settings
from cambio.functions.quotes import month_start, stored_decimal
from cambio.schemas import STORED_DECIMALS


def _overflow_flags(raw_prefix: str) -> Column:
    """True when a finite double did not fit its stored decimal (its cast came out null)."""
    flag = None
    for name in STORED_DECIMALS:
        x = F.col(raw_prefix + name)
        cond = x.isNotNull() & ~F.isnan(x) & F.col(name).isNull()
        flag = cond if flag is None else (flag | cond)
    return flag


def violation(
    overflow: Column,
    pair_max: int = settings.PAIR_MAX_CHARS,
    name_max: int = settings.NAME_MAX_CHARS,
) -> Column:
    """The first storage rule a cleaned row breaks, or null.

    Checked in order: a null pair, a pair over ``pair_max`` characters, a name over
    ``name_max`` characters, a number that does not fit its stored decimal
    (``overflow``). Lengths count characters, not bytes.
    """
    null_pair, pair_long, name_long, value_overflow = settings.VIOLATIONS
    return (
        F.when(F.col("pair").isNull(), F.lit(null_pair))
        .when(F.char_length("pair") > F.lit(pair_max), F.lit(pair_long))
        .when(F.char_length("name") > F.lit(name_max), F.lit(name_long))
        .when(overflow, F.lit(value_overflow))
    )


def conform_to_history(clean: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Stored form of cleaned quotes plus ``source_month`` and ``violation``.

    Doubles become decimals from their shortest decimal form, rounded half away from zero
    (6 places for prices and spread, 4 for the percent change); NaN becomes null. The trend
    label is kept as computed from the double, so 0.50004 is stored as 0.5000 and labelled
    up. ``keep`` lists extra leading columns carried through (the record order).

    The casts run once, in a first projection that also keeps the doubles; the rule check
    reads both in a second one, so no cast is evaluated twice per row.
    """
    raw = "_raw_"
    lead = [F.col(k) for k in keep if k in clean.columns]
    cast = clean.select(
        *lead,
        "pair",
        "name",
        *[stored_decimal(c, t).alias(c) for c, t in STORED_DECIMALS.items()],
        *[F.col(c).alias(raw + c) for c in STORED_DECIMALS],
        "trend",
        "source_ts",
        "collected_at",
    )
    out = [*lead, F.col("pair"), F.col("name"), *[F.col(c) for c in STORED_DECIMALS]]
    out += [
        F.col("trend"),
        F.col("source_ts"),
        F.col("collected_at"),
        month_start("source_ts").alias("source_month"),
        violation(_overflow_flags(raw)).alias("violation"),
    ]
    return cast.select(*out)


def collection_failures(conformed: DataFrame) -> DataFrame:
    """Collections holding at least one row that breaks a storage rule.

    ``bad_rows`` counts those rows and ``reasons`` lists their distinct violations in
    ascending order. A partial aggregate runs before the shuffle, so a hot collection costs
    one small row per map task.
    """
    return (
        conformed.where(F.col("violation").isNotNull())
        .groupBy("collected_at")
        .agg(
            F.count(F.lit(1)).alias("bad_rows"),
            F.array_sort(F.collect_set("violation")).alias("reasons"),
        )
    )
