"""Find secrets in every version of every document, scanning each distinct text once per rule version.

A ledger folder keeps what every rule version found in every text. Later runs scan only texts that are new,
or known ones by new rule versions.

All steps are DataFrame functions; nothing runs in Python on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.session import fresh_dir
from kontor.sources.tables import read_if_present


class Rule(NamedTuple):
    """A kind of secret. ``group``: the part of a match that needs ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]++)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"[0-9a-f]{24,}+"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}+"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
)

FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"
LEDGER = "blob string, rules array<string>, findings array<struct<start:int,end:int,rule:string>>"


def named(rule: Rule) -> str:
    """The version of a rule as the ledger knows it."""
    return f"{rule.kind}:{rule.version}"


def matches_of(text: Column, rule: Rule) -> Column:
    """All leftmost, non-overlapping matches of a rule, in order: the gap before each, its length, and whether it is long enough.

    Splitting at the matches gives the lengths of the stretches between them. All lengths are in code points.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"), F.transform(found, F.length).alias("length"),
                         F.transform(parts, F.length).alias("part"))
    matches = F.transform(F.filter(steps, lambda x: x["length"].isNotNull()), lambda x, i: F.struct(
        F.lit(named(rule)).alias("rule"), i.alias("i"), x["gap"].alias("gap"), x["length"].alias("length"), (x["part"] >= rule.least).alias("fits")))
    return F.when(F.regexp_like(text, pattern), matches).otherwise(F.array().cast(
        "array<struct<rule:string,i:int,gap:int,length:int,fits:boolean>>"))


def scan_blobs(blobs: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the blobs (blob, text) with each rule version that the ledger doesn't hold for them yet.

    Returns new ledger rows (``LEDGER``): the rule versions applied and what each found. The place of a match is the sum
    of all gaps and matches before it, a running sum over the matches of a text, so the time grows
    with their number only.
    """
    none = F.array().cast("array<string>")
    if ledger is None:
        todo = blobs.withColumn("_done", none)
    else:
        done = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("_done"))
        todo = blobs.join(done, "blob", "left").withColumn("_done", F.coalesce("_done", none))
    fresh = F.array_except(F.array(*[F.lit(named(r)) for r in rules]), F.col("_done"))
    nothing = F.array().cast("array<struct<rule:string,i:int,gap:int,length:int,fits:boolean>>")
    matches = F.concat(*[F.when(F.array_contains("_done", named(r)), nothing).otherwise(matches_of(F.col("text"), r)) for r in rules])
    single = (todo.where(F.size(fresh) > 0).select("blob", fresh.alias("rules"), F.explode_outer(matches).alias("m"))
              .select("blob", "rules", "m.*"))
    before = Window.partitionBy("blob", "rule").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    start = (F.col("gap") + F.coalesce(F.sum(F.col("gap") + F.col("length")).over(before), F.lit(0))).cast("int")
    placed = single.select("blob", "rules", "rule", "length", "fits", start.alias("start"))
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"), "rule")
    return placed.groupBy("blob").agg(F.first("rules").alias("rules"), F.array_sort(F.collect_list(F.when(F.col("fits"), span))).alias("findings"))


def with_findings(rows: DataFrame, text: str = "text", ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``findings``: the secrets in each row's text, as spans by start, then in the order of the rules.

    Equal texts are one blob, named by its SHA-256, and scanned once. Blobs that the folder ``ledger`` holds already are
    scanned only by rule versions that are new to them, and what is found is appended to it; by default a new folder is
    used. Findings of replaced rule versions stay in the ledger but no longer count. A null text counts as empty.
    """
    spark, folder = rows.sparkSession, ledger or fresh_dir(rows.sparkSession, "secret_ledger")
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(content, 256)
    blobs = rows.select(digest.alias("blob"), content.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    scan_blobs(blobs, read_if_present(spark, folder, LEDGER) if ledger else None, rules).write.mode("append").parquet(folder)
    ranks = F.array(*[F.lit(named(r)) for r in rules])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    current = F.filter("findings", lambda x: F.array_contains(ranks, x["rule"]))
    hits = (spark.read.schema(LEDGER).parquet(folder).withColumn("findings", current).where(F.size("findings") > 0)
            .groupBy("blob").agg(F.flatten(F.collect_list("findings")).alias("found")))

    def span(x: Column) -> Column:
        rank = F.array_position(ranks, x["rule"]).cast("int")
        return F.struct(x["start"].alias("start"), rank.alias("rank"), x["end"].alias("end"), F.element_at(kinds, rank).alias("kind"))

    spans = F.array_sort(F.transform("found", span))
    packed = rows.select(F.struct(*rows.columns).alias("_row"), digest.alias("_blob"))
    return (packed.join(hits.select(F.col("blob").alias("_blob"), spans.alias("findings")), "_blob", "left")
            .select("_row.*", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings")))


def listed(findings: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redacted(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with each found stretch replaced by ``mark``; stretches that overlap become one."""
    walked = F.aggregate(
        findings, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda held, x: F.struct(
            F.greatest(held["at"], x["end"]).alias("at"),
            F.when(x["start"] < held["at"], held["out"]).otherwise(F.concat(
                held["out"], F.substring(text, held["at"] + 1, x["start"] - held["at"]), F.lit(mark))).alias("out")),
        lambda held: F.concat(held["out"], F.substring(text, held["at"] + 1, F.length(text))))
    return F.when(F.size(findings) > 0, walked).otherwise(text)
