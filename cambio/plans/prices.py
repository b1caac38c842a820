"""Daily prices of every pair, without gaps, and how much they move within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambio.plans.reports import daily_pair_summary

DOLLAR = "USD-BRL"


def daily_price_series(history: DataFrame, dollar: str = DOLLAR) -> DataFrame:
    """The price of every pair on every day, in reais and in US dollars.

    A day's price is its last bid. A day without a quote carries the last price forward, up to
    the last day that any pair has a quote. Each price is repeated up to the day before the
    pair's next one, so no row waits for the whole past of its pair. ``price_usd`` divides by
    the dollar's price of the same day, carried or not; it is null where there is none or zero.
    """
    closes = daily_pair_summary(history).select("pair", "source_day", F.col("close_bid").alias("price_brl"))
    last = closes.agg(F.max("source_day").alias("last_day"))
    following = F.lead("source_day").over(Window.partitionBy("pair").orderBy("source_day"))
    spans = closes.withColumn("next_day", following).join(F.broadcast(last))  # one row
    until = F.coalesce(F.date_sub("next_day", 1), "last_day")
    days = spans.withColumn("day", F.explode(F.sequence("source_day", until)))
    days = days.select("pair", "day", "price_brl", (F.col("day") != F.col("source_day")).alias("carried"))
    rates = days.where(F.col("pair") == dollar).select("day", F.col("price_brl").alias("rate"))
    in_dollars = F.try_divide(F.col("price_brl").cast("double"), F.col("rate").cast("double"))
    return days.join(rates, "day", "left").select("pair", "day", "price_brl", in_dollars.alias("price_usd"), "carried")


def pair_volatility(history: DataFrame) -> DataFrame:
    """Per pair and source day, the range of the bids as a fraction of their mean.

    Range and mean come from exact decimals: the range times the count is divided by the sum.
    A mean of zero gives null. Rows without a source time or bid are left out.
    """
    rows = history.where(F.col("source_ts").isNotNull() & F.col("bid").isNotNull())
    days = rows.groupBy("pair", F.to_date("source_ts").alias("source_day")).agg(
        F.count(F.lit(1)).alias("n_quotes"), F.sum("bid").alias("total"), (F.max("bid") - F.min("bid")).alias("span")
    )
    span = (F.col("span") * F.col("n_quotes").cast("decimal(18,0)")).cast("double")
    return days.select("pair", "source_day", "n_quotes", F.try_divide(span, F.col("total").cast("double")).alias("volatility"))
