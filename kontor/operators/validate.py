"""Checks on commands typed at operator desks (all text) before they are published.

Every entry is accepted or rejected with the first reason that applies:

* ``no_account``: the account is null or empty (anything else is kept as typed);
* ``bad_option``: the option is not an optional sign and decimal digits (any
  Unicode decimal digit) with value 1, 2 or 3 (deposit, withdraw, get_balance);
* ``bad_amount`` (deposit and withdraw only): the amount, trimmed of control
  characters and spaces, is not an ASCII floating literal as Java reads it
  (decimal with optional exponent, or hexadecimal with a ``p`` exponent, and an
  optional ``f``/``d`` suffix), or its value is NaN or infinite.

All checks are built-in string functions, so the job stays in the JVM.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.schemas import DEPOSIT, GET_BALANCE, WITHDRAW

NO_ACCOUNT, BAD_OPTION, BAD_AMOUNT = "no_account", "bad_option", "bad_amount"

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?\z"
_HEX = r"^[+-]?0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?\z"
_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"


@functools.lru_cache(maxsize=1)
def decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit, for ``translate``."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def option_command(option: F.Column) -> F.Column:
    """The command an option selects, or null when the option is not valid."""
    src, dst = decimal_digit_map()
    ascii_opt = F.translate(option, src, dst)
    digit = F.regexp_extract(ascii_opt, r"^\+?0*([123])\z", 1)
    return (F.when(digit == "1", F.lit(DEPOSIT)).when(digit == "2", F.lit(WITHDRAW))
            .when(digit == "3", F.lit(GET_BALANCE)))


def parse_amount(amount: F.Column) -> F.Column:
    """The finite double an amount text denotes, or null."""
    trimmed = F.regexp_replace(amount, _TRIM, "")
    literal = trimmed.rlike(_DECIMAL) | trimmed.rlike(_HEX)
    value = F.try_cast(trimmed, "double") if hasattr(F, "try_cast") else trimmed.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    return F.when(amount.isNotNull() & literal & finite, value)


def validate_commands(entries: DataFrame) -> DataFrame:
    """Accepted commands and rejected entries: entry_id, account_no, command, amount, reject_reason."""
    cmd = option_command(F.col("option"))
    amt = parse_amount(F.col("amount"))
    acc = F.col("account_no")
    reason = (F.when(acc.isNull() | (acc == ""), F.lit(NO_ACCOUNT))
              .when(cmd.isNull(), F.lit(BAD_OPTION))
              .when((cmd != GET_BALANCE) & amt.isNull(), F.lit(BAD_AMOUNT)))
    checked = entries.select("entry_id", "account_no", cmd.alias("_cmd"), amt.alias("_amt"),
                             reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    return checked.select(
        "entry_id", "account_no", F.when(ok, F.col("_cmd")).alias("command"),
        F.when(ok & (F.col("_cmd") != GET_BALANCE), F.col("_amt")).alias("amount"), "reject_reason")
