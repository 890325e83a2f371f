"""Find rows that may equal another one, without moving the others.

Only hashes of rows are shuffled. Those that occur twice are marked in a bitmap of at most 16 MB,
which every task gets; a row stays if its bit is set. So few rows without an equal stay that
callers can afford to compare the rest exactly, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoweave.session import written

#: Bits of a hash that choose its place, and those of them that choose the bit in a bitmap of 4 KB.
_PLACE_BITS, _BIT_BITS = 27, 15


def _low_bits(value: Column, n: int) -> Column:
    return value.bitwiseAND(F.lit((1 << n) - 1))


def possible_repeats(rows: DataFrame, columns: list[str]) -> DataFrame:
    """All ``rows`` that equal another one in ``columns``, NULLs equal, and a small share of the rest."""
    digest = F.xxhash64(*[F.col(c) for c in columns])
    twice = rows.select(digest.alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    places = twice.select(F.shiftright(_low_bits(F.col("_h"), _PLACE_BITS), _BIT_BITS).alias("_map"), _low_bits(F.col("_h"), _BIT_BITS).alias("_bit"))
    bitmaps = written(places.repartition("_map").groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    bit = _low_bits(digest, _BIT_BITS)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, _low_bits(bit, 3).cast("int")) == 1
    own_map = F.shiftright(_low_bits(digest, _PLACE_BITS), _BIT_BITS)
    return rows.join(F.broadcast(bitmaps), own_map == F.col("_map")).where(is_set).select(*[rows[c] for c in rows.columns])
