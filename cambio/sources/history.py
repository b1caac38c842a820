"""The quote history table: a Parquet directory partitioned by source month.

Layout: one directory per ``source_month`` (null months in Spark's default partition),
rows sorted by pair and collection time inside each file, so that scans by month prune
whole directories and scans by pair skip row groups. The table is append-only: a load adds
files and never rewrites a stored row. Uniqueness of (pair, source_ts) is kept by the load
protocol (anti-join before append) rather than by the storage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from cambio.operators.numbering import number_rows
from cambio.session import path_exists
from cambio.schemas import HISTORY, HISTORY_COLUMNS


#: Files carry a Bloom filter of their pairs, so that a lookup of a few pairs skips row groups
#: whose range of pairs would allow them. It is sized for this many pairs in a row group.
PAIR_FILTER = {
    "parquet.bloom.filter.enabled#pair": "true",
    "parquet.bloom.filter.expected.ndv#pair": "10000",
}


class SchemaMismatch(ValueError):
    """The table at a path does not have the fixed history schema."""


@dataclass
class Prepared:
    """Written rows that readers of the table don't see yet."""

    rows: int = 0
    files: list[str] = field(default_factory=list)


def _layout(df: DataFrame) -> DataFrame:
    # One task writes each month's files in pair/collection order for row-group skipping.
    return df.sortWithinPartitions("source_month", "pair", "collected_at")


def _check_schema(found, where: str) -> None:
    want = {f.name: f.dataType for f in HISTORY.fields}
    have = {f.name: f.dataType for f in found.fields}
    if any(have.get(name) != dtype for name, dtype in want.items()):
        raise SchemaMismatch(f"{where}: expected {HISTORY.simpleString()}, "
                             f"found {found.simpleString()}")


class HistoryTable:
    """A history table at ``path`` (any Hadoop-compatible URI).

    ``base`` lists read-only Parquet locations holding earlier history (an export, a
    snapshot, another team's copy). They are read as part of the table and never
    written: appends go to ``path`` only, so a load over a large base writes just its
    new rows instead of copying what is stored.
    """

    def __init__(self, spark: SparkSession, path: str, base: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path
        self.base = tuple(base)

    # -- reading -----------------------------------------------------------------
    def exists(self) -> bool:
        """True when the table's folder exists (an empty table has no data files)."""
        return path_exists(self.spark, self.path)

    def _found_schema(self):
        """The schema of the stored files, or None when no data file exists yet."""
        try:
            return self.spark.read.parquet(self.path).schema
        except AnalysisException:
            return None

    def read(self) -> DataFrame:
        """The stored rows with the fixed schema: the base locations and the own folder."""
        own = self.spark.read.schema(HISTORY).parquet(self.path).select(*HISTORY_COLUMNS)
        for location in self.base:
            own = self.spark.read.schema(HISTORY).parquet(location).select(*HISTORY_COLUMNS).unionByName(own)
        return own

    def scan_months(self, first_month: dt.date, last_month: dt.date) -> DataFrame:
        """Rows whose source month lies in [first_month, last_month]; null months never match.

        On the partitioned layout the predicate is a partition filter, so only the
        directories of those months are listed and read.
        """
        m = F.col("source_month")
        return self.read().where(m.between(F.lit(first_month), F.lit(last_month)))

    def of_pairs(self, pairs: Sequence[str]) -> DataFrame:
        """All rows of the given pairs, skipping row groups that can't hold any of them."""
        return of_pairs(self.read(), pairs)

    # -- writing -----------------------------------------------------------------
    def ensure(self) -> "HistoryTable":
        """Create the table with the fixed schema if absent; check the schema if present.

        Repeating it changes nothing. An existing table with other columns or types raises
        :class:`SchemaMismatch` instead of being altered.
        """
        for location in self.base:
            _check_schema(self.spark.read.parquet(location).schema, location)
        if self.exists():
            found = self._found_schema()
            if found is not None:
                # Folder names alone don't tell the type of the month: without any month it is read as text.
                month = HISTORY["source_month"]
                found = StructType([month if x.name == month.name else x for x in found])
                _check_schema(found, self.path)
            return self
        empty = self.spark.createDataFrame([], HISTORY)
        empty.write.mode("errorifexists").partitionBy("source_month").parquet(self.path)
        return self

    def append(self, rows: DataFrame) -> None:
        """Append rows that already carry ids and the full history schema."""
        _layout(rows.select(*HISTORY_COLUMNS)).write.options(**PAIR_FILTER).mode("append").partitionBy(
            "source_month"
        ).parquet(self.path)

    @contextmanager
    def prepared(self, rows: DataFrame, column: str) -> Iterator[dict[object, Prepared]]:
        """``rows``, with ids, in files that each hold one value of ``column``, for ``publish``.

        They are written to a new folder in the table's own, so that files can be moved from it.
        Its name hides it from readers, and it goes at the end.
        """
        folder, value = f"{self.path}/_prepared-{uuid.uuid4().hex}", "_value"
        try:
            (
                rows.select(F.col(column).cast("string").alias(value), *HISTORY_COLUMNS)
                .sortWithinPartitions(value, "source_month", "pair", "collected_at")
                .write.options(**PAIR_FILTER).partitionBy(value, "source_month").parquet(folder)
            )
            found: dict[object, Prepared] = {}
            written = self.spark.read.schema(HISTORY).parquet(folder)
            for key, file, n in written.groupBy(column, F.input_file_name()).count().collect():
                part = found.setdefault(key, Prepared())
                part.rows += n
                part.files.append(unquote(file))
            yield found
        finally:
            fs, path = self._files
            fs.delete(path(folder), True)

    @cached_property
    def _files(self) -> tuple:
        """The table's file system and the class of its paths; looking them up takes longer than a move."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def publish(self, prepared: Prepared) -> None:
        """Append prepared rows by moving their files to the folders of their months."""
        fs, path = self._files
        for file in prepared.files:
            month = f"{self.path}/{file.split('/')[-2]}"
            fs.mkdirs(path(month))
            # One task gives its files in different folders the same name.
            if not fs.rename(path(file), path(f"{month}/part-{uuid.uuid4().hex}.parquet")):
                raise OSError(f"{file} could not be moved to {month}")

    def max_id(self, known_id: int = 0) -> int:
        """The greatest stored id, 0 for an empty table (a scalar).

        With an id that the table is known to have, only row groups with greater ones are read.
        """
        ids = self.read().select("id")
        if known_id:
            ids = ids.where(F.col("id") > F.lit(known_id))
        v = ids.agg(F.max("id")).first()[0]
        return int(v) if v is not None else known_id


def of_pairs(history: DataFrame, pairs: Sequence[str]) -> DataFrame:
    """The rows of the given pairs, compared exactly; none for an empty list.

    Each pair is a filter of its own, which the scan checks against the range and the Bloom
    filter of every row group. A single list of pairs would only be checked against the range.
    """
    wanted = F.lit(False)
    for pair in sorted(set(pairs)):
        wanted = wanted | (F.col("pair") == F.lit(pair))
    return history.where(wanted)


def write_partitioned_history(history: DataFrame, path: str) -> HistoryTable:
    """Write stored history laid out by source month, sorted by pair and collection time.

    Rows are dealt to ranges of month, pair and collection time, so a large month is written
    by several tasks, and each file holds few pairs. No row is added, lost or changed.
    """
    spark = history.sparkSession
    (
        history.select(*HISTORY_COLUMNS)
        .repartitionByRange("source_month", "pair", "collected_at")
        .sortWithinPartitions("source_month", "pair", "collected_at")
        .write.options(**PAIR_FILTER).mode("errorifexists")
        .partitionBy("source_month")
        .parquet(path)
    )
    return HistoryTable(spark, path)


def assign_ids(rows: DataFrame, base_id: int, order_by: list) -> DataFrame:
    """Give rows ids above ``base_id`` that increase with ``order_by`` (dense, unique)."""
    return number_rows(rows, order_by, start=base_id + 1, name="id")
