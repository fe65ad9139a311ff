"""Tables kept by month, of which only the months whose input changed are built again.

Each update writes its months to folders of its own.  The file ``months.csv``
names, for every month, the update that counts and the checksum of its input;
it is replaced once all rows are written.  So readers see the state before an
update or after it, also if the update fails, and a month that left the input
is gone.  Folders that no longer count stay until someone removes them.

A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.sources.files import path_exists, scan_csv, write_csv_single

UNDATED = "none"


def month_label(date: Column) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def _checksum(row_hash: Column) -> Column:
    """An order-free sum over whole rows."""
    return F.sum(row_hash.cast("decimal(20,0)")).cast("string")


def input_checksums(rows: DataFrame, month: Column, shared: Sequence[DataFrame]) -> dict[str, str]:
    """For each month a checksum of its distinct rows and of the ``shared`` tables, which all months use."""
    common = [df.agg(_checksum(_row_hash(df))).first()[0] or "" for df in shared]
    hashes = rows.select(month.alias("_month"), _row_hash(rows).alias("_hash")).distinct()  # rows may be large
    found = hashes.groupBy("_month").agg(_checksum(F.col("_hash"))).collect()
    return {label: "/".join([total, *common]) for label, total in found}


class MonthlyTable:
    """One or more tables by month below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.version = uuid.uuid4().hex
        self.months: dict[str, tuple[str, str]] = {}
        if path_exists(spark, f"{path}/months.csv"):
            index = scan_csv(spark, f"{path}/months.csv", "month string, checksum string, version string")
            self.months = {label: (checksum, version) for label, checksum, version in index.collect()}

    def changed(self, checksums: dict[str, str]) -> list[str]:
        """The months that are new or whose input differs from what they were built from."""
        return sorted(m for m, checksum in checksums.items() if self.months.get(m, ("",))[0] != checksum)

    def write(self, name: str, df: DataFrame, month: Column | None = None) -> DataFrame:
        """Write rows of changed months to table ``name``; return what was written.  They count from ``publish`` on.

        Without ``month``, ``df`` has a column ``month_label`` and its rows lie together by it.
        """
        folder = f"{self.path}/{name}/version={self.version}"
        if month is not None:
            df = df.withColumn("month_label", month).hint("rebalance", "month_label")  # few files for each month
        df.write.partitionBy("month_label").parquet(folder)
        return self.spark.read.schema(df.drop("month_label").schema).parquet(folder)

    def publish(self, checksums: dict[str, str]) -> None:
        """Make the written months count, and drop those without a checksum."""
        changed = set(self.changed(checksums))
        self.months = {m: (checksum, self.version if m in changed else self.months[m][1])
                       for m, checksum in checksums.items()}
        index = self.spark.createDataFrame([(m, *entry) for m, entry in sorted(self.months.items())],
                                           "month string, checksum string, version string")
        write_csv_single(self.spark, index, f"{self.path}/months.csv")

    def read(self, name: str, schema: T.StructType, months: Collection[str] | None = None) -> DataFrame:
        """The given months (default: all) of table ``name`` that count."""
        wanted = {m: version for m, (_, version) in self.months.items() if months is None or m in months}
        if not wanted:
            return self.spark.createDataFrame([], schema)
        versions = sorted(set(wanted.values()))
        full = T.StructType([*schema.fields, T.StructField("version", T.StringType()),
                             T.StructField("month_label", T.StringType())])
        rows = (self.spark.read.schema(full).option("basePath", f"{self.path}/{name}")
                .parquet(*[f"{self.path}/{name}/version={version}" for version in versions]))
        counting = [f"{version}/{m}" for m, version in wanted.items()]
        # Both are folder names, so Spark leaves out the other folders before it reads.
        return rows.where(F.concat_ws("/", "version", "month_label").isin(counting)).select(*schema.names)
