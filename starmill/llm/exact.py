"""Find rows whose texts are identical, by progressive refinement.

A text can only repeat if its length does, then if the hash of its prefix
does, and it does repeat if its full hash does.  The first pass reads the
cheap keys, length and prefix, of every row and counts them.  Only texts whose
cheap keys occur twice go on to the full hash, which then decides.  Which keys
survive is kept as a bitmap of fixed size, not as a list: it reaches every
task at any input size, a surviving key is always marked, and a key marked by
accident merely has its text hashed in vain.  So texts are never shuffled to
find their copies.

Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_CHARS = 64
# The bitmap of surviving keys has this many buckets of 32,768 bits (4 KB) each.
BITMAP_BUCKETS = 1024
_BUCKET_BITS = 32_768


def duplicates(rows: DataFrame, id_column: str, text: Column) -> DataFrame:
    """``rows`` with ``keep_id``, ``group_size`` and ``kept`` added.

    Rows with identical ``text`` form a group; null counts as empty.  The row
    with the largest id stays.  Ids are expected to be unique and not null.
    A text without a copy is a group of one.  Columns of ``rows`` that have
    the names of the added ones are replaced.  An empty table gives an empty
    result.
    """
    names = [c for c in rows.columns if c.lower() not in ("keep_id", "group_size", "kept")]
    text = F.coalesce(text, F.lit(""))
    length, prefix = F.octet_length(text), F.xxhash64(F.substring(text, 1, PREFIX_CHARS))

    # Lengths, then prefixes: both cost one read of the texts.
    cheap = rows.groupBy(length.alias("length"), prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("rows"))
    bitmap = (
        cheap.where("rows > 1")
        .select(_place(F.col("length"), F.col("prefix")).alias("place"))
        .groupBy(F.expr(f"place div {_BUCKET_BITS}").alias("bucket"))
        .agg(F.expr(f"bitmap_construct_agg(place % {_BUCKET_BITS})").alias("bits"))
    )
    # Full hashes of the survivors.
    keyed = (
        rows.select(
            F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
            F.col(f"`{id_column}`").alias("id"),
            text.alias("text"),
            _place(length, prefix).alias("place"),
        )
        .withColumn("bucket", F.expr(f"place div {_BUCKET_BITS}"))
        .join(F.broadcast(bitmap), "bucket", "left")
        .select("row", "id", F.when(_is_set("bits", f"place % {_BUCKET_BITS}"), F.sha2("text", 256)).alias("hash"))
    )
    groups = (
        keyed.where("hash is not null")
        .groupBy("hash")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )
    # Texts without a hash get a key of their own, or they would all meet in one task.
    own_key = F.coalesce("hash", F.col("id").cast("string"))
    return keyed.withColumn("hash", own_key).join(groups, "hash", "left").select(
        *[F.col("row").getField(c).alias(c) for c in names],
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"),
    )


def _place(length: Column, prefix: Column) -> Column:
    """Where the bitmap marks a length with a prefix."""
    return F.pmod(F.xxhash64(length, prefix), F.lit(BITMAP_BUCKETS * _BUCKET_BITS))


def _is_set(bits: str, position: str) -> Column:
    """Whether the binary column ``bits`` has a one at ``position``; null where there are no bits."""
    byte = f"cast(conv(hex(substring({bits}, cast(({position}) div 8 as int) + 1, 1)), 16, 10) as int)"
    return F.expr(f"({byte} & shiftleft(1, cast(({position}) % 8 as int))) != 0")
