"""Reproducible corpus shuffle into equal shards by a permutation of row numbers.

Every document gets a global row number, a keyed Feistel network permutes the
numbers, and the permuted number gives the shard and the slot within it.  The
place of a row is computed, not drawn: the same rows and seed give the same
shards on any cluster, and shard sizes differ by at most one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_BITS = 12
HALF_ROUNDS = 6
#: A walk that starts inside the wanted range leaves the surplus of the domain, which has fewer than
#: ceil(sqrt(n)) numbers, after as many steps at most.  Up to n = 4096 this bound is exact; above it
#: each further step is needed with a probability under 1/64.
WALK_STEPS = 64


def _remainder(value: Column, divisor: int) -> Column:
    return F.pmod(value, F.lit(divisor).cast("long"))


def _feistel(number: Column, left_size: int, right_size: int, seed: int) -> Column:
    """One pass of the network over ``[0, left_size * right_size)``.

    A number is a pair (number mod left_size, number div left_size).  Each half
    round adds a hash of one half to the other, which can be undone, so the
    whole is a permutation.
    """
    pair = F.struct(
        _remainder(number, left_size).alias("l"), F.floor(number / F.lit(left_size)).cast("long").alias("r")
    )

    def half_round(state: Column, key: Column) -> Column:
        left, right = state["l"], state["r"]
        return F.when(
            key % 2 == 0,
            F.struct(_remainder(left + _remainder(F.xxhash64(right, key), left_size), left_size).alias("l"), right.alias("r")),
        ).otherwise(
            F.struct(left.alias("l"), _remainder(right + _remainder(F.xxhash64(left, key), right_size), right_size).alias("r"))
        )

    keys = F.array(*[F.lit(seed * HALF_ROUNDS * 2 + i).cast("long") for i in range(HALF_ROUNDS)])
    return F.aggregate(keys, pair, half_round, lambda s: s["r"] * left_size + s["l"])


def permute(number: Column, n: int, seed: int = 0) -> Column:
    """A permutation of ``[0, n)`` keyed by ``seed``, evaluated row by row.

    The network's domain is the smallest near-square rectangle holding n
    numbers; a result outside ``[0, n)`` is permuted again until it falls
    inside (cycle walking).
    """
    if n < 2:
        return number.cast("long")
    left = int(n**0.5)
    while left * left < n:
        left += 1
    right = -(-n // left)
    once = _feistel(number.cast("long"), left, right, seed)
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK_STEPS)),
        once,
        lambda x, _: F.when(x < n, x).otherwise(_feistel(x, left, right, seed)),
    )
    return walk if left * right > n else once


def number_rows(rows: DataFrame, key: str, ties: list[str]) -> tuple[DataFrame, int]:
    """Adds ``row_number`` (from 0, gapless) in the order of a hash of ``key``, and returns the row count.

    Rows are numbered within ranges of the hash, which hold near equal shares
    whatever the keys look like; the ranges' start numbers come from one count
    per range.  ``ties`` order rows with equal keys.
    """
    order = F.xxhash64(F.col(key))
    bucket = F.shiftrightunsigned(order, 64 - BUCKET_BITS).cast("int")
    counts = dict(rows.groupBy(bucket.alias("bucket")).count().collect())  # 2 ** BUCKET_BITS rows at most
    starts, total = [], 0
    for b in range(2**BUCKET_BITS):
        starts.append(total)
        total += counts.get(b, 0)
    start = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    within = Window.partitionBy("_bucket").orderBy("_order", key, *ties)
    numbered = (
        rows.withColumns({"_order": order, "_bucket": bucket})
        .withColumn("row_number", F.row_number().over(within) - 1 + F.get(start, F.col("_bucket")))
        .drop("_order", "_bucket")
    )
    return numbered, total


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Assigns each row of ``docs(doc_id, text)`` a shard in ``[0, shards)`` and a gapless slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law,
    shard, slot, grown_shard and row_number.  ``law`` is always ``rows``: row
    counts of shards differ by at most one.  ``grown_shard`` is null, as adding
    a shard deals all rows anew.

    A null text has size 1 and the checksum of an empty one.  Repeated rows each
    get a place of their own.  Rows with equal doc_id, size and checksum are
    interchangeable, so which of them takes which place is open.  An empty table
    gives an empty result; other columns of ``docs`` are ignored.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32")
    )
    numbered, total = number_rows(rows, "doc_id", ["size", "text_crc32"])
    place = numbered.withColumn("_place", permute(F.col("row_number"), total, seed))
    return place.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        _remainder(F.col("_place"), shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards over all documents."""
    return shard_documents(spark.read.parquet(f"{tables}/documents.parquet"))
