"""The history table in a relational database, reached over JDBC.

The database enforces the key: a unique constraint on (pair, source_ts), under which
null source times are distinct. A load stages its cleaned, conformed rows in a table
unique to the run (a parallel JDBC write from the executors), then runs one
``INSERT ... SELECT ... WHERE NOT EXISTS`` per collection, in collection order, each in
its own transaction: a collection that conflicts with a concurrent writer fails whole.
The staging table is dropped at the end. Ids come from the table's identity column.

Only statements travel through the driver's connection; rows move between the executors
and the database.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambio.operators.clean import clean_quotes
from cambio.operators.conform import collection_failures, conform_to_history
from cambio.operators.load import drop_failed_collections
from cambio.schemas import STORED_COLUMNS

# Session settings naming the database; without a URL loads use the file store.
URL_SETTING = "spark.cambio.history.jdbc.url"
TABLE_SETTING = "spark.cambio.history.jdbc.table"
DEFAULT_TABLE = "quote_history"

_COLUMN_SQL = {
    "pair": "VARCHAR(20) NOT NULL",
    "name": "VARCHAR(100)",
    "high": "DECIMAL(18,6)",
    "low": "DECIMAL(18,6)",
    "abs_change": "DECIMAL(18,6)",
    "pct_change": "DECIMAL(8,4)",
    "bid": "DECIMAL(18,6)",
    "ask": "DECIMAL(18,6)",
    "spread": "DECIMAL(18,6)",
    "trend": "VARCHAR(16)",
    "source_ts": "TIMESTAMP",
    "collected_at": "TIMESTAMP",
    "source_month": "DATE",
}


def table_setting(spark: SparkSession) -> str:
    return spark.conf.get(TABLE_SETTING, DEFAULT_TABLE)


class JdbcHistoryStore:
    """History table ``table`` in the database at ``url``."""

    def __init__(self, spark: SparkSession, url: str, table: str = DEFAULT_TABLE):
        self.spark = spark
        self.url = url
        self.table = table

    def _connect(self):
        return self.spark.sparkContext._jvm.java.sql.DriverManager.getConnection(self.url)

    def _execute(self, statements: list[str]) -> list[int]:
        """Run statements in one transaction; returns their update counts."""
        conn = self._connect()
        try:
            conn.setAutoCommit(False)
            counts = []
            for sql in statements:
                stmt = conn.createStatement()
                try:
                    counts.append(stmt.executeUpdate(sql))
                finally:
                    stmt.close()
            conn.commit()
            return counts
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def exists(self) -> bool:
        conn = self._connect()
        try:
            meta = conn.getMetaData()
            for name in (self.table, self.table.upper(), self.table.lower()):
                rs = meta.getTables(None, None, name, None)
                if rs.next():
                    return True
            return False
        finally:
            conn.close()

    def ensure(self) -> "JdbcHistoryStore":
        """Create the table with its identity id and unique key if it is absent."""
        if not self.exists():
            cols = ", ".join(f"{c} {t}" for c, t in _COLUMN_SQL.items())
            self._execute([
                f"CREATE TABLE {self.table} (id BIGINT GENERATED BY DEFAULT AS IDENTITY "
                f"PRIMARY KEY, {cols}, CONSTRAINT {self.table}_key UNIQUE (pair, source_ts))"
            ])
        return self

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table)

    def insert_stored(self, stored: DataFrame) -> None:
        """Copy existing history rows, ids included, into the table."""
        stored.select("id", *STORED_COLUMNS).write.jdbc(self.url, self.table, mode="append")

    def _max_id(self) -> int:
        v = self.read().agg(F.max("id")).first()[0]
        return int(v) if v is not None else 0

    def backfill(self, records: DataFrame) -> DataFrame:
        """Load raw records; returns the rows this load added, read back."""
        conformed = conform_to_history(clean_quotes(records), keep=())
        ok = drop_failed_collections(conformed, collection_failures(conformed))
        stage = f"{self.table}_stage_{uuid.uuid4().hex[:12]}"
        ok.select(*STORED_COLUMNS).write.jdbc(self.url, stage, mode="errorifexists")
        base = self._max_id()
        cols = ", ".join(STORED_COLUMNS)
        picked = ", ".join(f"s.{c}" for c in STORED_COLUMNS)
        absent = (
            f"NOT EXISTS (SELECT 1 FROM {self.table} h "
            f"WHERE h.pair = s.pair AND h.source_ts = s.source_ts)"
        )
        try:
            times = [
                r["collected_at"]
                for r in ok.select("collected_at").distinct()
                .orderBy(F.col("collected_at").asc_nulls_last()).collect()
            ]
            for at in times:
                match = "s.collected_at IS NULL" if at is None else f"s.collected_at = TIMESTAMP('{at}')"
                self._execute([
                    f"INSERT INTO {self.table} ({cols}) SELECT {picked} FROM {stage} s "
                    f"WHERE {match} AND {absent}"
                ])
        finally:
            self._execute([f"DROP TABLE {stage}"])
        return self.read().where(F.col("id") > F.lit(base))
