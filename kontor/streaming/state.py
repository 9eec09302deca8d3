"""State per account that a stream carries from batch to batch, kept as a table.

A batch writes rows only for the accounts that it touched, under its own
``batch=<id>`` folder, so a retried batch replaces its own rows and nothing
else. Every ``merge_every`` batches one writes the rows of all accounts, and
older folders are not read again. Rows are stored by bucket of accounts: a
batch reads the buckets that its accounts fall into.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.sources.tables import read_if_present


@dataclass(frozen=True)
class StateTable:
    """One row per ``account_no`` and batch that changed it, with the columns of ``schema``.

    ``buckets`` and ``merge_every`` must stay the same for a table once written.
    Each bucket is written by one task, so very many accounts need more buckets.
    """

    path: str
    schema: T.StructType
    buckets: int = 16
    merge_every: int = 20

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("account_no"), F.lit(self.buckets)).cast("int")

    def _stored(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField("batch", T.LongType()),
                                                  T.StructField("bucket", T.IntegerType())])

    def _rows(self, spark: SparkSession, batch_id: int, buckets: list[int] | None = None) -> DataFrame:
        """The newest row of each account written before ``batch_id``."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        merged = max(batch_id // self.merge_every * self.merge_every - 1, 0)
        rows = spark.read.schema(self._stored()).option("basePath", self.path).parquet(
            *[f"{self.path}/batch={n}" for n in range(merged, batch_id)])
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        return rows.groupBy("account_no").agg(
            *[F.max_by(c, "batch").alias(c) for c in self.schema.fieldNames() if c != "account_no"])

    def rows_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state of all accounts as the batches before ``batch_id`` left it."""
        return self._rows(spark, batch_id)

    def batches(self, spark: SparkSession) -> int:
        """How many batches have written to the table."""
        written = read_if_present(spark, self.path, self._stored())
        newest = None if written is None else written.agg(F.max("batch")).first()[0]
        return 0 if newest is None else newest + 1

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The state, as earlier batches left it, of the accounts that occur in ``batch``."""
        if batch_id == 0:
            return self._rows(batch.sparkSession, 0)
        touched = [row[0] for row in batch.select(self._bucket()).distinct().collect()]
        rows = self._rows(batch.sparkSession, batch_id, touched)
        return rows.join(batch.select("account_no"), "account_no", "left_semi")

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows of the accounts that batch ``batch_id`` touched."""
        rows = changed.select(*self.schema.fieldNames())
        if (batch_id + 1) % self.merge_every == 0:
            idle = self._rows(changed.sparkSession, batch_id).join(rows.select("account_no"), "account_no", "left_anti")
            rows = rows.unionByName(idle)
        (rows.withColumn("bucket", self._bucket()).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/batch={batch_id}"))

    def latest(self, spark: SparkSession) -> DataFrame:
        """One row per account after the last batch; no rows before the first."""
        return self._rows(spark, self.batches(spark))
