"""Bulk ID assignment: allocate IDs in batches and pair them with entities by position.

Pairing by position needs a dense 1-based position over an ordered table.
``with_position`` computes it without sending a whole group to one task:
rows are range-partitioned on the order key and sorted, each task numbers its
own rows, and a table of per-partition counts (one row per partition and
group) turns local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.session import checkpoint_root

MARKET, SELECTION = "market", "selection"
# The entity list of the bulk assignment: markets first, then selections.
TYPE_ORDER = {MARKET: 1, SELECTION: 2}
ID_ORDER = ["request_id", "batch_no", "slot"]


def with_position(df: DataFrame, order: list[str], groups: list[str] | None = None,
                  name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` order, within ``groups``.

    ``order`` must be unique within a group so that positions are stable
    across retries. The tagged rows are checkpointed once: the counts and
    the rows must come from the same range partitioning, and two separately
    planned range exchanges would sample their bounds independently.
    """
    groups = groups or []
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = groups + order
    checkpoint_root(spark)
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy(*groups, "_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (tagged.join(offsets.select(*groups, "_pid", "_before", "_first"), groups + ["_pid"])
            .withColumn(name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_mid", "_before", "_first"))


def requested_slots(requests: DataFrame, batch_size: int = 8) -> DataFrame:
    """One row per ID asked for: request_id, entity_type, pos, batch_no, slot.

    Batches are exploded first and spread over the cluster, then their slots,
    so a huge request never sits in one task.
    """
    req = requests.where(F.col("n") > 0).select("request_id", "entity_type", F.col("n").cast("long").alias("n"))
    batches = req.withColumn("batch_no", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("n") - 1) / batch_size).cast("long"))))
    batches = batches.repartition("request_id", "batch_no")
    slots = batches.withColumn("slot", F.explode(F.sequence(
        F.lit(0), (F.least(F.lit(batch_size), F.col("n") - F.col("batch_no") * batch_size) - 1).cast("int"))))
    return slots.select("request_id", "entity_type",
                        (F.col("batch_no") * batch_size + F.col("slot")).alias("pos"), "batch_no", "slot")


def allocate_ids(requests: DataFrame, seed: int = 42, batch_size: int = 8, low: int = 1,
                 high: int = 30000, generator: Callable | None = None) -> DataFrame:
    """Expand ``(request_id, entity_type, n)`` requests into IDs in batches of ``batch_size``.

    Requests with ``n <= 0`` give nothing. The default generator draws each ID from a hash of the seed,
    request and position, so reruns and task retries give the same IDs; a
    ``generator`` (a function of a pandas frame with ``request_id, entity_type,
    pos`` returning the ``entity_id`` series) can replace it.
    """
    ids = requested_slots(requests, batch_size)
    if generator is None:
        span = high - low + 1
        return ids.withColumn("entity_id", (F.lit(low) + F.pmod(
            F.xxhash64(F.lit(seed), F.col("request_id"), F.col("pos")), F.lit(span))).cast("int"))

    out_schema = T.StructType(ids.schema.fields + [T.StructField("entity_id", T.IntegerType())])

    def draw(frames):
        for pdf in frames:
            pdf["entity_id"] = generator(pdf).astype("int32")
            yield pdf

    return ids.mapInPandas(draw, out_schema)


def free_ids(wanted: DataFrame, used: DataFrame) -> DataFrame:
    """``n`` unused 32-bit IDs per type of ``wanted`` (entity_type, n), numbered ``_k`` from 1.

    ``used`` holds the distinct (entity_type, entity_id) taken already. Among
    the first ``n + taken`` integers from 1 on, past the largest one going on
    with the negative ones, at least ``n`` are free.
    """
    block = 1 << 16
    taken = used.groupBy("entity_type").agg(F.count("*").alias("_taken"))
    span = wanted.join(taken, "entity_type", "left").withColumn("_span", F.col("n") + F.coalesce("_taken", F.lit(0)))
    blocks = span.select("entity_type", "_span", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_span") - 1) / block).cast("long"))).alias("_block"))
    numbers = blocks.repartition("entity_type", "_block").select("entity_type", F.explode(F.sequence(
        F.col("_block") * block, F.least((F.col("_block") + 1) * block, F.col("_span")) - 1)).alias("_i"))
    ids = numbers.select("entity_type", "_i", (
        F.pmod(F.col("_i") + 1 + (1 << 31), F.lit(1 << 32)) - (1 << 31)).cast("int").alias("entity_id"))
    free = ids.join(used, ["entity_type", "entity_id"], "left_anti")
    return with_position(free, ["_i"], ["entity_type"], "_k").select("entity_type", "_k", "entity_id")


def repair_issued_ids(requests: DataFrame, issued: DataFrame, batch_size: int = 8) -> DataFrame:
    """Every ID asked for, with the issued one where it is good and a new one where it is missing or a duplicate.

    The first holder of an ID within a type (by request, then position) keeps
    it. New IDs were never issued for the type, so none occurs twice in it.
    """
    slot = ["request_id", "batch_no", "slot", "entity_type"]
    answers = issued.groupBy(*slot).agg(F.min("entity_id").alias("issued_id"))
    asked = requested_slots(requests, batch_size).join(answers, slot, "left")
    held = ["entity_type", "issued_id"]
    row = F.struct("request_id", "pos")
    first = asked.where(F.col("issued_id").isNotNull()).groupBy(*held).agg(F.min(row).alias("_first"))
    status = (F.when(F.col("issued_id").isNull(), "missing")
              .when(F.col("_first") != row, "duplicate").otherwise("kept"))
    checkpoint_root(requests.sparkSession)
    checked = asked.join(first, held, "left").withColumn("status", status).drop("_first").checkpoint(eager=True)
    repaired = with_position(checked.where(F.col("status") != "kept"), ["request_id", "pos"], ["entity_type"], "_k")
    wanted = checked.where(F.col("status") != "kept").groupBy("entity_type").agg(F.count("*").alias("n"))
    new = free_ids(wanted, issued.select("entity_type", "entity_id").distinct())
    kept = checked.where(F.col("status") == "kept").withColumn("entity_id", F.col("issued_id"))
    return kept.unionByName(repaired.join(new, ["entity_type", "_k"]).drop("_k")).select(
        "request_id", "entity_type", "pos", "batch_no", "slot", "issued_id", "status", "entity_id")


def _keep_last_position(pairs: DataFrame, extra: list[str]) -> DataFrame:
    """One row per distinct entity (type, id, name): the pairing of its last position."""
    best = F.max_by(F.struct("list_pos", "entity_id", *extra), F.col("list_pos"))
    return (pairs.groupBy("entity_type", "id", "name").agg(best.alias("s"))
            .select("entity_type", "id", "name", "s.list_pos", "s.entity_id", *[f"s.{c}" for c in extra]))


def assign_ids(entities: DataFrame, issued: DataFrame) -> DataFrame:
    """Per entity type, the k-th listed entity gets the k-th issued ID of that type."""
    ents = with_position(entities.select("entity_type", "id", "name", "list_pos"),
                         ["list_pos"], ["entity_type"], "_k")
    ids = with_position(issued.select("entity_type", *ID_ORDER, "entity_id"), ID_ORDER,
                        ["entity_type"], "_k").select("entity_type", "_k", "entity_id")
    return _keep_last_position(ents.join(ids, ["entity_type", "_k"]), [])


def _type_rank(col: str = "entity_type") -> F.Column:
    rank = F.lit(None).cast("int")
    for t, r in sorted(TYPE_ORDER.items(), key=lambda kv: -kv[1]):
        rank = F.when(F.col(col) == t, F.lit(r)).otherwise(rank)
    return rank


def union_entities(entities: DataFrame) -> DataFrame:
    """Markets then selections, each in list order, repeats kept, numbered from 1."""
    ranked = entities.withColumn("source_rank", _type_rank()).where(F.col("source_rank").isNotNull())
    pos = with_position(ranked.select("source_rank", "entity_type", "id", "name", "list_pos"),
                        ["source_rank", "list_pos"])
    return pos.select("position", F.col("source_rank").cast("int"), "entity_type", "id", "name", "list_pos")


def assign_entity_ids(entities: DataFrame, issued: DataFrame) -> DataFrame:
    """The concatenated entity list paired with the concatenated ID list by position.

    Missing ID batches shift later IDs, so a selection can receive a market ID;
    ``id_type`` is the type of the ID received.
    """
    ents = union_entities(entities).withColumnRenamed("position", "_k")
    ids = issued.withColumn("_rank", _type_rank()).where(F.col("_rank").isNotNull())
    ids = with_position(ids.select("_rank", *ID_ORDER, F.col("entity_type").alias("id_type"), "entity_id"),
                        ["_rank"] + ID_ORDER, name="_k").select("_k", "entity_id", "id_type")
    return _keep_last_position(ents.join(ids, "_k"), ["id_type"])


def entities_by_type(assignments: DataFrame) -> DataFrame:
    """Per ID type: assignments, and those whose entity type differs from it."""
    return assignments.groupBy("id_type").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("entity_type") != F.col("id_type")).alias("n_mismatched"))


def entities_by_id(assignments: DataFrame) -> DataFrame:
    """Per assigned (id_type, entity_id): the entities holding it; more than one is a collision."""
    return assignments.groupBy("id_type", "entity_id").agg(
        F.count("*").alias("n"),
        F.sort_array(F.collect_list(F.struct("entity_type", "id"))).alias("members"))


def id_collision_report(issued: DataFrame) -> DataFrame:
    """Issued IDs handed out more than once within a type, with how often and since when."""
    per_req = issued.groupBy("entity_type", "entity_id", "request_id").agg(F.count("*").alias("n"))
    return (per_req.groupBy("entity_type", "entity_id").agg(
        F.sum("n").alias("n_issued"), F.count("*").alias("n_requests"),
        F.min("request_id").alias("first_request"))
        .where(F.col("n_issued") >= 2)
        .select("entity_type", "entity_id", F.col("n_issued").cast("long"),
                F.col("n_requests").cast("long"), "first_request"))


def id_shortfall_report(requests: DataFrame, issued: DataFrame, batch_size: int = 8) -> DataFrame:
    """Per request: IDs wanted and issued, and batches expected, issued and missing."""
    per_batch = issued.groupBy("request_id", "batch_no").agg(F.count("*").alias("n"))
    got = per_batch.groupBy("request_id").agg(F.sum("n").alias("n_issued"),
                                              F.count("*").alias("batches_issued"))
    wanted = F.greatest(F.col("n"), F.lit(0)).cast("int")
    out = requests.select("request_id", "entity_type", wanted.alias("wanted")).join(got, "request_id", "left")
    issued_n = F.coalesce("n_issued", F.lit(0)).cast("long")
    b_issued = F.coalesce("batches_issued", F.lit(0)).cast("long")
    expected = F.ceil(F.col("wanted") / F.lit(batch_size)).cast("long")
    return out.select("request_id", "entity_type", "wanted", issued_n.alias("n_issued"),
                      expected.alias("batches_expected"), b_issued.alias("batches_issued"),
                      (expected - b_issued).alias("batches_missing"),
                      (issued_n < F.col("wanted")).alias("short"))
