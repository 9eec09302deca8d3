"""Conversations as training texts: windows of a token budget, with a mask of what is to be learned.

All steps are DataFrame functions; nothing runs in Python on the executors.

A window is a row of turns, each written as ``<turn role>``, a line break, its text, ``</turn>`` and a line break.
Roles are percent-encoded. A backslash in a text is doubled, and one is put after the ``<`` of anything that reads
like a turn mark, so marks stay unambiguous and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 256  # turns that are windowed together; longer conversations are split across tasks
ASSISTANT, SYSTEM = "assistant", "system"
END = "</turn>\n"
_ORDER = ("turn", "role", "text")


def escaped(text: Column) -> Column:
    """The text without anything that reads like a turn mark."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<(?=/?turn)", r"<\\")


def unescaped(text: Column) -> Column:
    """The text as it was before ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens(text: Column) -> Column:
    """A token for each four bytes begun, and four for the marks of the turn."""
    return F.ceil(F.octet_length(text) / 4) + 4


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, history_turns: int = 4,
                 tokens: Column | None = None, together: bool = False) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Returns (conv_id, stretch, window, text, loss, repeated, tokens), windows in the order of stretch and window.
    Sums of the tokens of earlier turns decide where windows end; turns are never cut, so only a turn that is
    too long by itself, with the system turn, exceeds the budget. Each window repeats the conversation's latest system turn
    and up to ``history_turns`` turns before it of ``history`` tokens together: its first ``repeated`` turns.
    ``loss`` lists the (start, length) of the assistant texts, in code points; repeated ones are not in it.

    ``tokens`` counts the tokens of the columns role and text; by default they are estimated. Turns are ordered by
    number, then role and text, null first; repeated rows are turns of their own. A null role or text counts as
    empty, a null conv_id as one conversation. Other columns are ignored.

    A conversation is cut into stretches of 256 turn numbers, which different tasks handle. Callers that gather
    whole conversations afterwards pass ``together`` and save a shuffle.
    """
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    rows = plain.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(0)))
    # what a stretch repeats from earlier ones: the last turns of the one before it, and the latest system turn
    last = rows.where(F.pmod("turn", F.lit(STRETCH)) >= STRETCH - history_turns).where(F.col("role") != SYSTEM).withColumn(
        "stretch", F.col("stretch") + 1)
    heads = (rows.groupBy("conv_id", "stretch")
             .agg(F.max(F.when(F.col("role") == SYSTEM, F.struct(*_ORDER))).alias("head")))
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    heads = (heads.withColumn("head", F.last("head", ignorenulls=True).over(before)).where("head is not null")
             .select("conv_id", "head.*", "stretch"))
    everything = (rows.withColumn("own", F.lit(True)).unionAll(heads.unionByName(last.select(heads.columns)).select(rows.columns)
                                                               .withColumn("own", F.lit(False))))
    if together:
        everything = everything.repartition("conv_id")
    size = estimated_tokens(F.col("text")) if tokens is None else tokens
    header = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n"))
    body = escaped(F.col("text"))
    is_system = F.col("role") == SYSTEM
    sized = everything.select(
        "conv_id", "stretch", "own", *_ORDER[:1], size.cast("long").alias("size"), is_system.alias("is_system"),
        F.struct(F.concat(header, body, F.lit(END)).alias("text"), F.length(header).alias("head"), F.length(body).alias("body"),
                 size.cast("long").alias("size"), (F.col("role") == ASSISTANT).alias("learned"), is_system.alias("is_system")).alias("piece"))

    stretch = Window.partitionBy("conv_id", "stretch")
    order = stretch.orderBy("own", "turn", "piece")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    mine = F.when(F.col("own"), F.col("size")).otherwise(0)
    placed = sized.select(
        "*", F.row_number().over(order).alias("place"),
        F.coalesce(F.sum(mine).over(earlier), F.lit(0)).alias("start"),
        F.max(F.when(F.col("is_system"), F.col("size")).otherwise(0)).over(stretch).alias("reserved"),
        F.last(F.when(F.col("is_system"), F.col("piece")), ignorenulls=True).over(earlier).alias("system"),
        F.collect_list(F.when(~F.col("is_system"), F.col("piece"))).over(order.rowsBetween(-history_turns, -1)).alias("recent"))
    room = F.greatest(F.lit(budget - history) - F.col("reserved"), F.lit(1))
    # turns inside one multiple of the room share a window; one that crosses a multiple joins them if it fits
    spans = (placed.where("own").withColumn("room", room).withColumn("span", F.floor(F.col("start") / F.col("room")))
             .withColumn("crosses", F.floor((F.col("start") + F.col("size") - 1) / F.col("room")) > F.col("span")))
    opened = F.min("start").over(Window.partitionBy("conv_id", "stretch", "span"))
    spans = spans.withColumn("window", F.col("span") * 2 + (
        F.col("crosses") & (F.col("start") + F.col("size") - opened > F.col("room"))).cast("int"))
    gathered = spans.groupBy("conv_id", "stretch", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("turns"),
        F.min_by(F.struct("system", "recent"), "place").alias("context"))
    # of the turns before the window, the latest that fit the history's tokens and what the window leaves
    taken = F.aggregate("turns", F.coalesce("context.system.size", F.lit(0)), lambda n, x: n + x["piece"]["size"])
    limit = F.least(F.lit(history), budget - taken)
    fits = F.aggregate(
        F.reverse("context.recent"), F.struct(F.lit(0).cast("long").alias("held"), F.lit(0).alias("n")),
        lambda held, x: F.struct((held["held"] + x["size"]).alias("held"),
                                 (held["n"] + (held["held"] + x["size"] <= limit).cast("int")).alias("n")),
        lambda held: held["n"])
    recent = F.slice("context.recent", F.size("context.recent") - F.col("n_recent") + 1, F.col("n_recent"))
    shown = (gathered.withColumn("n_recent", fits)
             .withColumn("repeats", F.concat(F.when(F.col("context.system").isNotNull(), F.array("context.system"))
                                             .otherwise(F.slice("context.recent", 1, 0)), recent))
             .withColumn("pieces", F.concat("repeats", F.transform("turns", lambda x: x["piece"]))))
    repeated = F.size("repeats")
    spots = F.aggregate(
        F.transform("pieces", lambda x, i: F.struct(x["head"].alias("head"), x["body"].alias("body"), F.length(x["text"]).alias("length"),
                                                    (x["learned"] & (i >= repeated)).alias("learned"))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")),
        lambda held, x: F.struct((held["at"] + x["length"]).alias("at"), F.when(x["learned"], F.array_append(
            held["loss"], F.struct((held["at"] + x["head"]).alias("start"), x["body"].alias("length")))).otherwise(held["loss"]).alias("loss")),
        lambda held: held["loss"])
    return shown.select(
        "conv_id", "stretch", "window", F.array_join(F.transform("pieces", lambda x: x["text"]), "").alias("text"), spots.alias("loss"),
        repeated.alias("repeated"), F.aggregate("pieces", F.lit(0).cast("long"), lambda n, x: n + x["size"]).alias("tokens"))


def read_turns(text: Column, repeated: Column) -> Column:
    """The turns (role, text) that a window holds beyond its repeated ones."""
    marked = F.split(text, END, -1)
    turns = F.slice(marked, repeated + 1, F.size(marked) - 1 - repeated)
    return F.transform(turns, lambda x: F.struct(
        F.url_decode(F.regexp_extract(x, "^<turn ([^>]*)>\n", 1)).alias("role"),
        unescaped(F.substring(x, F.locate("\n", x) + 1, F.length(x))).alias("text")))


def learned_text(text: Column, loss: Column) -> Column:
    """Everything under the loss mask of a window, without escapes."""
    return F.array_join(F.transform(loss, lambda x: unescaped(F.substring(text, x["start"] + 1, x["length"]))), "")
