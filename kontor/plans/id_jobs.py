"""Jobs for bulk ID allocation and assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.operators import ids
from kontor.plans.common import output_dir, table, write_table

SEED = 42


def allocate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.allocate_ids(table(spark, data_dir, "id_requests"), seed=SEED)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.assign_ids(table(spark, data_dir, "entities"), table(spark, data_dir, "issued_ids"))


def union_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.union_entities(table(spark, data_dir, "entities"))


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.assign_entity_ids(table(spark, data_dir, "entities"), table(spark, data_dir, "issued_ids"))


def assign_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bulk assignment, written with its counts per ID type."""
    out = output_dir(spark, "assign_entity_ids")
    written = write_table(assignments(spark, data_dir), f"{out}/assignments")
    write_table(ids.entities_by_type(written), f"{out}/counts_by_id_type")
    return written


def entities_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.entities_by_type(assignments(spark, data_dir))


def entities_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.entities_by_id(assignments(spark, data_dir))


def id_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.id_collision_report(table(spark, data_dir, "issued_ids"))


def id_shortfall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.id_shortfall_report(table(spark, data_dir, "id_requests"), table(spark, data_dir, "issued_ids"))


def repair_issued_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ID requests completed after failed batches and collisions, good IDs kept."""
    return ids.repair_issued_ids(table(spark, data_dir, "id_requests"), table(spark, data_dir, "issued_ids"))
