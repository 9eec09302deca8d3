"""Scalar helpers: the wire codec, key hashing, time buckets and text parsing."""

from kontor.functions.keys import java_string_hash, routed_partition, utc_day, utc_hour

__all__ = ["java_string_hash", "routed_partition", "utc_day", "utc_hour"]
