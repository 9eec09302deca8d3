"""A registry that gives every listed entity an ID of its own for good.

The registry is a table that only grows. A batch gives IDs to the entities that it lists for the first time,
none of them issued elsewhere or registered before. Entities that a repeated batch finds registered already keep their IDs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.ids import free_ids, with_position
from kontor.session import checkpoint_root
from kontor.sources.tables import read_if_present
from kontor.streaming.runner import read_batches, run_available

REGISTERED = "entity_type string, id int, name string, entity_id int"
LISTED = "entity_type string, id int, name string, first_pos long, n_listed long, batch_id long"


def _same_entity(a: DataFrame, b: DataFrame):
    return (a.entity_type == b.entity_type) & (a.id == b.id) & a.name.eqNullSafe(b.name)


def registry_writer(out: str, issued: DataFrame) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that registers the entities of a batch in ``out``.

    ``issued`` (entity_type, entity_id) holds IDs that must not be given.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listed = batch.groupBy("entity_type", "id", "name").agg(F.min("list_pos").alias("first_pos"), F.count("*").alias("n_listed"))
        listed.write.mode("overwrite").parquet(f"{out}/listed/batch_id={batch_id}")
        seen = spark.read.parquet(f"{out}/listed/batch_id={batch_id}").select("entity_type", "id", "name")
        known = read_if_present(spark, f"{out}/registry", REGISTERED)
        used = issued.select("entity_type", "entity_id")
        if known is not None:
            seen = seen.join(known, _same_entity(seen, known), "left_anti")
            used = used.unionAll(known.select("entity_type", "entity_id"))
        numbered = with_position(seen, ["id", "name"], ["entity_type"], "_k")
        ids = free_ids(seen.groupBy("entity_type").agg(F.count("*").alias("n")), used.distinct())
        checkpoint_root(spark)
        new = numbered.join(ids, ["entity_type", "_k"]).select("entity_type", "id", "name", "entity_id").checkpoint()
        new.write.mode("append").parquet(f"{out}/registry")

    return step


def register_entities(spark: SparkSession, entities: DataFrame, issued: DataFrame, out: str) -> DataFrame:
    """Register all entities that the stream holds now; returns each with its ID, first position and number of listings."""
    run_available(entities, f"{out}/checkpoint", foreach_batch=registry_writer(out, issued))
    ids = spark.read.schema(REGISTERED).parquet(f"{out}/registry")
    listed = read_batches(spark, f"{out}/listed", LISTED).groupBy("entity_type", "id", "name").agg(
        F.min("first_pos").alias("first_pos"), F.sum("n_listed").alias("n_listed"))
    return ids.join(listed, _same_entity(ids, listed)).select(ids.entity_type, ids.id, ids.name, "entity_id", "first_pos", "n_listed")
