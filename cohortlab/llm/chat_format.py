"""Training text from chat logs, in DataFrame operations only.

A chat product logs events, not conversations: messages arrive in streamed
pieces, people edit what they wrote, and replies are generated again. The log is
dealt out by conversation and each message is folded from its events in order of
their sequence; then the conversation is rendered with marked turns.

Events have conv_id, sequence, message (its place in the conversation), kind,
role and text. Kinds are

* ``message``: the message now has this text,
* ``delta``: the text is appended to the message,
* ``edit``: the text replaces the message, and the conversation goes on from
  there, so what followed the message until then is gone,
* ``regenerate``: as an edit that empties the message before it is streamed anew.

A rendered turn is ``### role: text</turn>`` and a line break. Backslashes break
up these marks inside texts and roles, so a text can't open or close a turn, and
reading a rendered conversation gives back every text as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
_KINDS = ("message", "delta", "edit", "regenerate")


def escaped(text: Column) -> Column:
    """``text`` with backslashes inside everything that could be read as a mark."""
    for mark, broken in (("\\", "\\\\"), ("##", "#\\#"), ("</turn>", "<\\/turn>")):
        text = F.replace(text, F.lit(mark), F.lit(broken))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(log: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): the messages that stand at the end of the ``log``.

    An event that was delivered repeatedly counts once; different events of one
    sequence all count. Events of another kind or without a sequence are left
    out. Null texts are empty. A message has the last role that its events name,
    or an empty one; without a ``message`` event it begins with its first piece.
    """
    events = log.where(F.col("kind").isin(*_KINDS) & F.col("sequence").isNotNull()).repartition("conv_id")
    branch = F.when(F.col("kind").isin("edit", "regenerate"), F.col("sequence"))
    folded = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_set(F.struct("sequence", "kind", "role", "text"))).alias("events"), F.max(branch).alias("branch"))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    dropped = F.max("branch").over(earlier)
    standing = folded.withColumn("dropped", dropped).withColumn(
        "events", F.filter("events", lambda e: F.col("dropped").isNull() | (e["sequence"] > F.col("dropped")))).where(F.size("events") > 0)
    begun = F.array_max(F.transform(F.filter("events", lambda e: e["kind"] != "delta"), lambda e: e["sequence"]))
    pieces = F.filter("events", lambda e: F.col("begun").isNull() | (e["sequence"] >= F.col("begun")))
    roles = F.array_compact(F.transform("events", lambda e: e["role"]))
    return standing.withColumn("begun", begun).select(
        "conv_id", "message", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(pieces, lambda e: e["text"]), "").alias("text"))


def rendered(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """(conv_id, segments): each conversation as pieces (text, loss) that follow one another.

    ``loss`` is true for the texts of the role ``learned``, which a model is to
    learn to write, and false for marks and all other texts. A conversation is
    one value, so it must fit into a task's memory.
    """
    role = F.replace(escaped(F.col("role")), F.lit(": "), F.lit(":\\ "))
    turns = messages.select("conv_id", F.struct(
        "message", F.concat(F.lit("### "), role, F.lit(": ")).alias("opening"), escaped(F.col("text")).alias("text"),
        (F.col("role") == learned).alias("loss")).alias("turn"))

    def segments(turn: Column) -> Column:
        mark = F.lit(False).alias("loss")
        return F.array(F.struct(turn["opening"].alias("text"), mark), F.struct(turn["text"].alias("text"), turn["loss"].alias("loss")),
                       F.struct(F.lit(TURN_END).alias("text"), mark))

    ordered = F.array_sort(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(F.flatten(F.transform(ordered, segments)).alias("segments"))


def whole_text(segments: Column) -> Column:
    """The rendered conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The texts that count for the loss, as they were before rendering."""
    return unescaped(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def turns_read(text: Column) -> Column:
    """Role, line break, text and line break of every turn of a rendered conversation."""
    return unescaped(F.regexp_replace(text, f"(?s)### (.*?): (.*?){TURN_END}", "$1\n$2\n"))


def digests(log: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of each conversation of a ``log``, read back from its rendered form."""
    whole = rendered(final_messages(log)).select(
        "conv_id", whole_text(F.col("segments")).alias("whole"), learned_text(F.col("segments")).alias("learned"))
    return whole.select(
        "conv_id", F.regexp_count("whole", F.lit(TURN_END)).cast("long").alias("n_turns"),
        F.sha2(turns_read(F.col("whole")), 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.char_length("whole").cast("long").alias("formatted_chars"))
