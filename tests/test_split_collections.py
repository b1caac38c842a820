"""A collection whose payloads arrive in two micro-batches is loaded like one that arrives whole."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cambio.schemas import STORED_COLUMNS
from cambio.session import fresh_dir
from cambio.sources.history import HistoryTable
from cambio.sources.tables import read_table
from cambio.streaming import ingest
from tests.conftest import data_dir


def streamed(spark, payloads, cuts, restart):
    """The rows stored when payloads land in chunks that end at the given ids."""
    d = data_dir("sf0.001")
    lookups = [read_table(spark, d, x) for x in ("instruments", "pair_names")]
    table, root, path = HistoryTable(spark, fresh_dir(spark, "history")), fresh_dir(spark, "ingest"), fresh_dir(spark, "landing")
    low = -1
    for i, high in enumerate(cuts):
        payloads.where((F.col("payload_id") > low) & (F.col("payload_id") <= high)).coalesce(1).write.mode("append").parquet(path)
        low = high
        if restart or i == len(cuts) - 1:
            stream = spark.readStream.schema(payloads.schema).option("maxFilesPerTrigger", 1).parquet(path)
            ingest.start_ingest_stream(stream, table, *lookups, root, f"{root}/checkpoint").awaitTermination()
    for _ in range(2):
        ingest.finish_ingest(table, *lookups, root)
    return Counter(tuple(r) for r in table.read().select(*STORED_COLUMNS).collect())


@pytest.mark.parametrize("restart", [False, True])
def test_a_split_collection_is_loaded_whole(spark, restart):
    d = data_dir("sf0.001")
    payloads = read_table(spark, d, "rate_payloads").unionByName(read_table(spark, d, "market_payloads"))
    ids = sorted((r["payload_id"], r["collected_at"]) for r in payloads.select("payload_id", "collected_at").collect())
    middle = [a for (a, at), (_, following) in zip(ids, ids[1:]) if at == following]
    whole = streamed(spark, payloads, [ids[-1][0]], restart)
    assert whole and streamed(spark, payloads, [middle[0], middle[len(middle) // 2], ids[-1][0]], restart) == whole
