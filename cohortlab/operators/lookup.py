"""Tell cheaply which rows can't have a partner in another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap piece, as Spark's bitmap functions make them.
_PIECE = 32_768


def with_possible(rows: DataFrame, wanted: DataFrame, keys: list[str], output: str, megabytes: int = 16) -> DataFrame:
    """``rows`` with the boolean ``output``: false if ``wanted`` surely has no row with the same ``keys``.

    The wanted keys are hashed into a bitmap of at most ``megabytes``, of which
    only the pieces with a key exist; it is broadcast, so ``rows`` are not
    shuffled. A few other rows are called possible too, more of them the fuller
    the bitmap is. Null keys count as equal.
    """
    slot = F.pmod(F.xxhash64(F.lit("slot"), *keys), F.lit(megabytes << 23))
    piece, bit = F.floor(slot / _PIECE), (slot % _PIECE).cast("int")
    bitmap = wanted.select(piece.alias("_piece"), bit.alias("_bit")).groupBy("_piece").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = F.col("_bits").isNotNull() & (F.getbit(F.coalesce(byte, F.lit(0)), bit % 8) == 1)
    return rows.withColumn("_piece", piece).join(F.broadcast(bitmap), "_piece", "left").select(*rows.columns, possible.alias(output))
