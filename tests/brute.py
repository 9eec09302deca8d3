"""Slow, obvious plain-Python versions of the jobs, used to check the Spark jobs.

Everything here runs in plain Python on small tables read with pyarrow.
The wire reader is written from the proto3 encoding rules, independently of
the library's codec.
"""

from __future__ import annotations

import datetime as dt
import math
import struct

import pyarrow.parquet as pq


class Malformed(Exception):
    pass


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    shift, out = 0, 0
    for _ in range(10):
        if i >= len(buf):
            raise Malformed
        b = buf[i]
        i += 1
        out |= (b & 0x7F) << shift
        if b < 0x80:
            return out, i
        shift += 7
    raise Malformed


def _fields(buf: bytes):
    """(field number, wire type, value) triples; raises Malformed on bad input."""
    i = 0
    while i < len(buf):
        tag, i = _varint(buf, i)
        num, wt = tag >> 3, tag & 7
        if num == 0:
            raise Malformed
        if wt == 0:
            v, i = _varint(buf, i)
        elif wt == 1:
            if i + 8 > len(buf):
                raise Malformed
            v, i = buf[i:i + 8], i + 8
        elif wt == 2:
            n, i = _varint(buf, i)
            if i + n > len(buf):
                raise Malformed
            v, i = buf[i:i + n], i + n
        elif wt == 5:
            if i + 4 > len(buf):
                raise Malformed
            v, i = buf[i:i + 4], i + 4
        else:
            raise Malformed
        yield num, wt, v


def _amount(buf: bytes) -> float:
    amount = 0.0
    for num, wt, v in _fields(buf):
        if num == 2 and wt == 1:
            amount = struct.unpack("<d", v)[0]
    return amount


def decode(value: bytes | None):
    """(account_no, command, amount, error) of one record value."""
    if value is None:
        return None, None, None, "null_value"
    try:
        account, payload_parts = "", []
        for num, wt, v in _fields(value):
            if num == 1 and wt == 2:
                account = v.decode("utf-8")
            elif num == 2 and wt == 2:
                payload_parts.append(v)
        case, body = None, b""
        for part in payload_parts:
            for num, wt, v in _fields(part):
                if num in (1, 2, 3) and wt == 2:
                    if num != case:
                        body = b""
                    case = num
                    body += v
        amount = _amount(body) if case in (1, 2) else None
    except (Malformed, UnicodeDecodeError):
        return None, None, None, "malformed"
    if case is None:
        return None, None, None, "no_payload"
    if account == "":
        return None, None, None, "no_account"
    return account, {1: "deposit", 2: "withdraw", 3: "get_balance"}[case], amount, None


def naive_utc(value):
    """A timestamp as Spark returns it in a UTC session: naive, in UTC."""
    if value is not None and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def table(data_dir: str, name: str) -> list[dict]:
    """Rows of a table, with timestamps as Spark returns them."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime):
                r[k] = naive_utc(v)
    return rows


def records(data_dir: str) -> list[dict]:
    return table(data_dir, "command_records")


def valid_commands(data_dir: str) -> list[dict]:
    """Distinct applicable commands, as dicts, in no particular order."""
    seen, out = set(), []
    for r in records(data_dir):
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        acc, cmd, amt, err = decode(r["value"])
        if err is not None or (amt is not None and not math.isfinite(amt)):
            continue
        out.append(dict(account_no=acc, topic=r["topic"], partition=r["partition"], offset=r["offset"],
                        ts=r["timestamp"], command=cmd, amount=amt))
    return out


def ledger(commands: list[dict], opening: dict | None = None, stale_rule: bool = False) -> list[dict]:
    """The account ledger, one event per command, in account order."""
    by_acc: dict[str, list[dict]] = {}
    for c in commands:
        by_acc.setdefault(c["account_no"], []).append(c)
    out = []
    for acc, rows in by_acc.items():
        rows.sort(key=lambda c: (c["offset"], c["partition"]))
        bal, seq_no, jseq, last = 0.0, 0, 0, None
        if opening and acc in opening:
            bal, seq_no, jseq, last = opening[acc]
        for c in rows:
            if stale_rule and last is not None and c["offset"] <= last:
                ev = "stale"
            elif c["command"] == "deposit":
                ev, bal, seq_no, jseq = "credited", bal + c["amount"], seq_no + 1, jseq + 1
            elif c["command"] == "withdraw":
                if c["amount"] <= bal:
                    ev, bal = "debited", bal - c["amount"]
                else:
                    ev = "declined"
                seq_no, jseq = seq_no + 1, jseq + 1
            else:
                ev, jseq = "balance", jseq + 1
            out.append(dict(c, event=ev, balance=bal, seq_no=seq_no, journal_seq=jseq))
    return out


def windows(commands: list[dict], lifetime_us: int = 60_000_000) -> list[tuple]:
    """(account_no, start_us, n) of fixed live windows."""
    by_acc: dict[str, list[dict]] = {}
    for c in commands:
        by_acc.setdefault(c["account_no"], []).append(c)
    out = []
    for acc, rows in by_acc.items():
        rows.sort(key=lambda c: (c["us"], c["offset"], c["partition"]))
        start, n = None, 0
        for c in rows:
            if start is None or c["us"] >= start + lifetime_us:
                if start is not None:
                    out.append((acc, start, n))
                start, n = c["us"], 0
            n += 1
        out.append((acc, start, n))
    return out
