"""Column expressions for record keys, partitions and UTC time buckets.

All of these are built-in Spark SQL functions, so the work never crosses into
Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.schemas import TOPIC_PARTITIONS

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def java_string_hash(key: Column) -> Column:
    """Java ``String.hashCode`` of a string column, as a signed 32-bit int.

    The JVM computes it itself, through ``java.util.Objects.hashCode``: the
    hash over UTF-16 code units, ``h = 31 * h + u`` modulo 2^32. Spark's own
    ``hash()`` is Murmur3 and would place records elsewhere. Catalyst takes the
    call for non-deterministic and pushes no filter below it, so filter first.
    Folding over the code units in SQL would be pushed, but takes five times as long.
    """
    return F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), key).cast("int")


def routed_partition(key: Column, n: int = TOPIC_PARTITIONS) -> Column:
    """The partition a keyed producer picks: ``abs(hash) % n``, the abs taken in 64 bits."""
    return (F.abs(java_string_hash(key).cast("long")) % F.lit(n)).cast("int")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
