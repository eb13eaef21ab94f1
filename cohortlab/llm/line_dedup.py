"""Line deduplication: an edit-distance join on shared segments, in DataFrame operations only.

A line that repeats elsewhere in the corpus, exactly or within a few edits, is
kept once; longer lines may differ by more edits. If two lines are at most n
edits apart and the shorter one is cut into n + 1 segments, some segment is left
whole in the other line, at a place that the lengths narrow down. So every line
is filed under its own segments and under the few substrings of it that could be
a segment of a line as long or shorter. Lines that share a key are compared by
edit distance.

Exact copies are merged before that. Of the lines under one key only the most
frequent one is compared with all others: near copies of one line all meet it,
so a large group costs one comparison a line, not one a pair. Lines that it does
not reach are then compared with the rest of their key, so no link is lost.
Where one edit is allowed, they are filed anew for that, under all of their text
but one small part.

Two lines are only compared by edit distance if the numbers of their characters
allow it, as an edit adds at most one character and takes away at most one. Few
variants of one text that share a key but differ in some words get further.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.components import components
from cohortlab.llm.storage import possible, table, written


#: Edits allowed in the longest lines; the number of keys grows with the cube of it.
MOST_EDITS = 5
#: Megabytes of the bitmap of all segments. It serves some ten million lines; beyond that more substrings pass.
SEGMENT_BITMAP = 32
#: Kinds of characters, by hash, that are counted before lines are compared.
CHARACTER_KINDS = 24


def _allowed(length: Column, edits: int, edited_from: int) -> Column:
    """Edits allowed between a line of ``length`` characters and one as long or longer."""
    return F.least(F.lit(max(edits, MOST_EDITS)), F.floor(length / edited_from) * edits)


def _once(value: Column) -> Column:
    """``value``, worked out once a row where it stands.

    Spark copies an expression to every place that uses its column, even into
    rows generated later, but leaves one with a random number in its place.
    """
    return F.when(F.rand() < 0, F.lit(None)).otherwise(value)


def _places(allowed: int, shorter: int) -> list[tuple[int, int, bool]]:
    """(segment, shift, own) of the keys that a line has as a partner of lines ``shorter`` by so many characters.

    ``own`` keys are the line's segments; the others are substrings of it that
    could be a segment of such a line with ``allowed`` edits.
    """
    return [(i, shift, shorter == shift == 0) for i in range(allowed + 1)
            for shift in range(max(-i, shorter - (allowed - i)), min(i, shorter + allowed - i) + 1)]


def _filed(kinds: DataFrame, edits: int, edited_from: int) -> DataFrame:
    """(line, times, key) for the segments and substrings that each line is filed under; odd keys allow several edits.

    Substrings that are no line's segment are left out as far as a bitmap of all
    segments tells, so most of them are never shuffled.
    """
    most = max(edits, MOST_EDITS)

    def places(allowed: int, shorter: int) -> Column:
        found = [F.struct(*[F.lit(v).alias(c) for c, v in zip(("i", "shift", "own"), place)]) for place in _places(allowed, shorter)]
        return F.array(*found) if found else F.array().cast("array<struct<i:int,shift:int,own:boolean>>")

    keys = F.array(*[F.array(*[places(allowed, shorter) for shorter in range(most + 1)]) for allowed in range(most + 1)])
    indexed = F.floor(F.octet_length("code") / 4) - F.col("shorter")
    # Four bytes a character, so that a substring is found without counting characters up to it.
    rows = kinds.where("text is not null").select("line", "times", _once(F.encode("text", "UTF-32")).alias("code")).select(
        "*", F.explode(F.array(*map(F.lit, range(most + 1)))).alias("shorter"))
    rows = rows.withColumns({"indexed": indexed, "allowed": _allowed(indexed, edits, edited_from).cast("int")}).where("allowed >= greatest(shorter, 1)")
    rows = rows.select("line", "times", "code", "indexed", "allowed", F.inline(F.get(F.get(keys, F.col("allowed")), F.col("shorter"))))
    parts = F.col("allowed") + 1
    base, longer = F.floor(F.col("indexed") / parts), F.col("indexed") % parts  # the last segments are one longer
    start = base * F.col("i") + F.greatest(F.lit(0), longer - (parts - F.col("i"))) + 1 + F.col("shift")
    size = base + F.when(longer >= parts - F.col("i"), 1).otherwise(0)  # as of the line that has the segment
    key = F.xxhash64("i", "indexed", F.substring("code", (4 * start - 3).cast("int"), (4 * size).cast("int")))
    several = F.when(F.col("allowed") > 1, key.bitwiseOR(F.lit(1))).otherwise(key.bitwiseAND(F.lit(-2)))
    own, others = (rows.where(kind).select("line", "times", _once(several).alias("key")) for kind in ("own", "not own"))
    return own.union(possible(others, own, "key", SEGMENT_BITMAP, places=3))


def _frames(line: Column, windows: int = 16) -> Column:
    """Hashes of a line without each of its ``windows`` parts; lines one edit apart share one."""
    length, out = F.char_length(line), []
    for shorter in range(2):
        indexed = length - shorter
        for i in range(windows):
            start, end = F.floor(indexed * i / windows), F.floor(indexed * (i + 1) / windows) + shorter
            out.append(F.xxhash64(F.lit(i), indexed, F.substring(line, F.lit(1), start.cast("int")),
                                  F.substring(line, (end + 1).cast("int"), length)))
    return F.array(*out)


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, text) of the distinct ``wanted`` lines, each once."""
    return possible(lines, wanted, "line").join(wanted, "line").groupBy("line").agg(F.min("text").alias("text"))


def _profiles(texts: DataFrame, edits: int, edited_from: int) -> DataFrame:
    """(line, profile) of each line of ``texts``: the edits it allows, and its number of characters of each kind."""
    kind = F.pmod(F.xxhash64("letter"), F.lit(CHARACTER_KINDS))
    letters = texts.select("line", F.explode(F.split("text", "")).alias("letter")).select("line", kind.alias("kind"))
    counts = letters.groupBy("line").agg(F.count("*").alias("length"), *[F.count_if(F.col("kind") == i).alias(f"n{i}") for i in range(CHARACTER_KINDS)])
    return counts.select("line", F.struct(_allowed(F.col("length"), edits, edited_from).alias("allowed"), "length", *[
        F.col(f"n{i}").cast("int").alias(f"n{i}") for i in range(CHARACTER_KINDS)]).alias("profile"))


def _alike(one: str, other: str) -> Column:
    """Whether two profiles leave it possible that their lines are as few edits apart as allowed."""
    apart = [F.abs(F.col(f"{one}.{n}") - F.col(f"{other}.{n}")) for n in ("length", *(f"n{i}" for i in range(CHARACTER_KINDS)))]
    return reduce(add, apart) <= 2 * F.least(f"{one}.allowed", f"{other}.allowed")


def _near(pairs: DataFrame, texts: DataFrame, edits: int, edited_from: int) -> DataFrame:
    """The pairs (a, b) whose texts are at most as many edits apart as the shorter one allows."""
    left, right = (texts.select(F.col("line").alias(line), F.col("text").alias(text)) for line, text in (("a", "x"), ("b", "y")))
    allowed = _allowed(F.least(F.char_length("x"), F.char_length("y")), edits, edited_from)
    return pairs.join(left, "a").join(right, "b").where(
        F.levenshtein("x", "y", max(edits, MOST_EDITS)).between(F.lit(0), allowed)).select("a", "b")


def repeated_lines(docs: DataFrame, edits: int = 1, shortest: int = 20, edited_from: int = 60) -> DataFrame:
    """(doc_id, place) of the lines of (doc_id, text) to delete: all but the first of each class.

    Lines of at least ``shortest`` characters are equal to their copies; those
    of at least ``edited_from`` also to lines within a few edits, and to theirs:
    ``edits`` for each ``edited_from`` characters of the shorter line, up to
    MOST_EDITS. The first line is the one of the smallest doc_id, then place
    (counted from 0). Shorter lines are never repeated lines.
    """
    lines = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("place", "text"))
    lines = lines.where(F.char_length("text") >= shortest).withColumn("line", F.xxhash64("text"))
    edited = F.when(F.char_length("text") >= edited_from, F.col("text"))
    kinds = written(lines.groupBy("line").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("times"), F.first(edited).alias("text")), "lines")

    # Lines that share a key, with the most frequent line there.
    by_key = Window.partitionBy("key")
    best = F.max(F.struct("times", "line")).over(by_key)["line"]
    shared = written(_filed(kinds, edits, edited_from).select("key", "line", best.alias("centre"), F.min("line").over(by_key).alias("least"),
                                  F.max("line").over(by_key).alias("most")).where("least <> most").select("key", "line", "centre"), "shared-keys")
    texts = written(_texts(kinds.select("line", "text"), shared.select("line").distinct()), "shared-lines")
    profiles = written(_profiles(texts, edits, edited_from), "line-profiles")
    one_side, other_side = (profiles.select(F.col("line").alias(line), F.col("profile").alias(profile)) for line, profile in (("a", "s"), ("b", "t")))
    pairs = shared.where("line <> centre").select(F.col("line").alias("a"), F.col("centre").alias("b")).distinct()
    pairs = pairs.join(one_side, "a").join(other_side, "b").where(_alike("s", "t")).select("a", "b")
    near = written(_near(pairs, texts, edits, edited_from), "near-lines")
    # Lines that a key's centre does not reach are compared with the other lines there.
    reached = near.select(F.col("a").alias("line"), F.col("b").alias("centre"))
    others = shared.where("line <> centre")
    open_ = written(others.join(reached, ["line", "centre"], "left_anti").select("key", "line"), "open-lines")
    there = others.join(open_.select("key").distinct(), "key", "left_semi").select("key", "line")
    # One edit leaves all but one small part whole, so fewer lines need comparing.
    one, several = "key % 2 = 0", "key % 2 <> 0"
    framed = texts.join(there.where(one).select("line").distinct(), "line").select(
        F.explode(F.array_distinct(_frames(F.col("text")))).alias("key"), "line")
    open_ = framed.join(open_.where(one).select("line").distinct(), "line", "left_semi").select("key", "line").union(open_.where(several))
    there = framed.union(there.where(several))
    rest = open_.withColumnRenamed("line", "a").join(one_side, "a").join(there.withColumnRenamed("line", "b").join(other_side, "b"), "key").where(
        (F.col("a") != F.col("b")) & _alike("s", "t")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    classes = components(near.union(_near(rest, texts, edits, edited_from)))

    first = F.min("first").over(Window.partitionBy("component"))
    merged = kinds.join(classes, F.col("line") == F.col("node")).select("line", first.alias("first"))
    copied = kinds.where("times > 1").join(classes, F.col("line") == F.col("node"), "left_anti").select("line", "first")
    return lines.select("doc_id", "place", "line").join(merged.union(copied), "line").where(
        F.struct("doc_id", "place") != F.col("first")).select("doc_id", "place")


def deduplicate_lines(docs: DataFrame, edits: int = 1, shortest: int = 20, edited_from: int = 60) -> DataFrame:
    """``docs`` (doc_id, text and more) with repeated lines deleted from text, and n_deleted and n_left.

    ``n_deleted`` counts the lines deleted, ``n_left`` the remaining lines of at
    least ``shortest`` characters. See ``repeated_lines`` for what repeats. Null
    texts stay null; a text without a repeated line is unchanged; documents
    without a doc_id are left alone. Repeated rows of a doc_id are one document
    and stay alike. Columns of ``docs`` named n_deleted or n_left are replaced.
    """
    taken = {c.lower() for c in docs.columns}
    places, owner = (next(n for i in count(1) if (n := "_" * i + name) not in taken) for name in ("places", "owner"))
    deleted = repeated_lines(docs, edits, shortest, edited_from).groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("place").alias(places))
    base = docs.drop("n_deleted", "n_left")
    lines = F.split(F.col("text").cast("string"), "\n")
    left = F.array_join(F.filter(lines, lambda line, place: ~F.array_contains(places, place)), "\n")
    joined = base.join(deleted, base["doc_id"] == F.col(owner), "left")
    long_lines = F.size(F.filter(F.split("text", "\n"), lambda line: F.char_length(line) >= shortest))
    return joined.withColumn("text", F.when(F.col(places).isNull(), F.col("text")).otherwise(left)).select(
        *base.columns, F.coalesce(F.array_size(places), F.lit(0)).alias("n_deleted"),
        F.when(F.col("text").isNull(), 0).otherwise(long_lines).alias("n_left"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that earlier documents, or the same one, already have."""
    return deduplicate_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_deleted", "n_left")
