"""Declared schemas of every table the pipeline reads or writes."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(18, 6)
PERCENT = DecimalType(8, 4)

INSTRUMENTS = StructType([
    StructField("instrument_id", StringType()),
    StructField("source", StringType()),
    StructField("symbol", StringType()),
])

PAIR_NAMES = StructType([
    StructField("pair", StringType()),
    StructField("name", StringType()),
])

FETCH_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("source", StringType()),
    StructField("url", StringType()),
    StructField("params", MapType(StringType(), StringType())),
    StructField("collected_at", TimestampNTZType()),
])

FETCH_RESPONSES = StructType([
    StructField("request_id", LongType()),
    StructField("attempt", IntegerType()),
    StructField("status", IntegerType()),
    StructField("retry_after", StringType()),
    StructField("error", StringType()),
    StructField("body", StringType()),
])

PAYLOADS = StructType([
    StructField("payload_id", LongType()),
    StructField("source", StringType()),
    StructField("collected_at", TimestampNTZType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("body", StringType()),
])

QUOTE_FIELDS = [
    StructField("pair", StringType()),
    StructField("name", StringType()),
    StructField("bid", DoubleType()),
    StructField("ask", DoubleType()),
    StructField("high", DoubleType()),
    StructField("low", DoubleType()),
    StructField("abs_change", DoubleType()),
    StructField("pct_change", DoubleType()),
    StructField("source_ts", TimestampNTZType()),
    StructField("collected_at", TimestampNTZType()),
]

QUOTE_RECORDS = StructType([StructField("seq", LongType())] + QUOTE_FIELDS)

EXTRACTED_QUOTES = StructType([
    StructField("payload_id", LongType()),
    StructField("pos", IntegerType()),
    StructField("source", StringType()),
] + QUOTE_FIELDS)

HISTORY = StructType([
    StructField("id", LongType()),
    StructField("pair", StringType()),
    StructField("name", StringType()),
    StructField("high", PRICE),
    StructField("low", PRICE),
    StructField("abs_change", PRICE),
    StructField("pct_change", PERCENT),
    StructField("bid", PRICE),
    StructField("ask", PRICE),
    StructField("spread", PRICE),
    StructField("trend", StringType()),
    StructField("source_ts", TimestampNTZType()),
    StructField("collected_at", TimestampNTZType()),
    StructField("source_month", DateType()),
])

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
STORED_COLUMNS = [c for c in HISTORY_COLUMNS if c != "id"]

# Decimal type of every stored numeric column.
STORED_DECIMALS = {
    "high": PRICE,
    "low": PRICE,
    "abs_change": PRICE,
    "pct_change": PERCENT,
    "bid": PRICE,
    "ask": PRICE,
    "spread": PRICE,
}

TABLE_SCHEMAS = {
    "instruments": INSTRUMENTS,
    "pair_names": PAIR_NAMES,
    "fetch_requests": FETCH_REQUESTS,
    "fetch_responses": FETCH_RESPONSES,
    "rate_payloads": PAYLOADS,
    "market_payloads": PAYLOADS,
    "quote_records": QUOTE_RECORDS,
    "quote_history": HISTORY,
}
