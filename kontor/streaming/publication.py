"""Events published batch by batch, each batch as a whole or not at all.

A batch's files appear one by one while it is written, and are replaced when it is repeated after a failure. Readers
therefore go by a manifest: one row for each finished batch, written last, with the log positions that the batch
covers. A batch in the manifest is never written again, so a repeated one is published once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.sources.tables import read_if_present

MANIFEST_SCHEMA = T.StructType([
    T.StructField("covered", T.ArrayType(T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("n_events", T.LongType()),
        T.StructField("first_offset", T.LongType()), T.StructField("last_offset", T.LongType())]))),
    T.StructField("batch_id", T.LongType()),
])


@dataclass(frozen=True)
class Publication:
    """Event rows in ``path/batch_id=<id>`` and the manifest beside them in ``path_manifest``."""

    path: str

    def manifest(self, spark: SparkSession) -> DataFrame:
        """One row (covered, batch_id) for each finished batch."""
        found = read_if_present(spark, f"{self.path}_manifest", MANIFEST_SCHEMA)
        return spark.createDataFrame([], MANIFEST_SCHEMA) if found is None else found

    def publish(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Publish the events of batch ``batch_id`` unless it is finished already; return them as published."""
        spark, target = events.sparkSession, f"{self.path}/batch_id={batch_id}"
        if self.manifest(spark).where(F.col("batch_id") == batch_id).isEmpty():
            events.write.mode("overwrite").parquet(target)
            self._finish(spark.read.schema(events.schema).parquet(target), batch_id)
        return spark.read.schema(events.schema).parquet(target)

    def _finish(self, written: DataFrame, batch_id: int) -> None:
        """Enter the batch in the manifest. Its row is one file, which appears by being renamed."""
        covered = written.groupBy("topic", "partition").agg(
            F.count("*").alias("n_events"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
        (covered.agg(F.collect_list(F.struct(*covered.columns)).alias("covered")).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}_manifest/batch_id={batch_id}"))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The events of all finished batches."""
        rows = read_if_present(spark, self.path, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
        if rows is None:
            return spark.createDataFrame([], schema)
        return rows.join(self.manifest(spark), "batch_id", "left_semi").select(*schema.fieldNames())

    def progress(self, spark: SparkSession) -> DataFrame:
        """How far each log partition is published: batches, events, first and last offset."""
        return (self.manifest(spark).select("batch_id", F.inline("covered")).groupBy("topic", "partition")
                .agg(F.count("*").alias("n_batches"), F.sum("n_events").alias("n_events"),
                     F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")))
