"""Validating landed payloads as they stream in.

Each micro-batch of payloads (both sources, one stream) is validated as in the batch
job; rejected payloads go to a quarantine with their reason and valid ones pass on
unchanged. Outputs are written per batch id, so a restart never repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambio.operators.normalize import FX, MARKET, invalid_payloads
from cambio.streaming.state import read_all, write_batch

QUARANTINE = "quarantine"
PASSED = "passed"
QUARANTINE_SCHEMA = "payload_id bigint, source string, collected_at timestamp_ntz, reason string"


def _apply(batch: DataFrame, batch_id: int, root: str, instruments: DataFrame) -> None:
    rates = batch.where(F.col("source") == F.lit(FX))
    market = batch.where(F.col("source") == F.lit(MARKET))
    rejected = invalid_payloads(rates, market, instruments)
    write_batch(rejected, root, QUARANTINE, batch_id)
    passed = batch.join(
        batch.sparkSession.read.parquet(f"{root}/{QUARANTINE}/batch={batch_id:010d}").select("payload_id"),
        "payload_id",
        "left_anti",
    )
    write_batch(passed, root, PASSED, batch_id)


def start_quarantine_stream(
    payloads: DataFrame, instruments: DataFrame, root: str, checkpoint: str
) -> StreamingQuery:
    """Start validating a stream of landed payloads of both sources."""
    return (
        payloads.writeStream.foreachBatch(lambda df, bid: _apply(df, bid, root, instruments))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def quarantined(spark, root: str) -> DataFrame:
    """Every payload rejected so far, with its reason."""
    return read_all(spark, root, QUARANTINE, QUARANTINE_SCHEMA).drop("batch")


def passed_payloads(spark, root: str) -> DataFrame:
    """Every payload that passed validation so far."""
    return read_all(spark, root, PASSED).drop("batch")
