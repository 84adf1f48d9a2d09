"""Dealing rows into shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroweather.llm.storage import with_stored_place, written

#: Bits of an address that one page of the directory is indexed by.
PAGE_BITS = 12
#: 30 bits of the key's hash, then 30 of the row's own.
ADDRESS_BITS = 60
#: Files that a shard is written in, at most, so that several tasks share a large one.
SHARD_FILES = 16


def shard_rows(rows: DataFrame, key_columns: list[str], size: Column, most_bytes: int) -> DataFrame:
    """Deal ``rows`` into shards of at most ``most_bytes`` bytes.

    ``size`` gives a row's bytes (null: 0). Adds ``row_bytes``, ``shard`` (the hash
    prefix that its rows share, as text of 0s and 1s; empty if one shard holds all) and
    ``shard_bytes``; columns of these names are replaced.

    Rows with equal keys, null keys included, stay together unless they alone exceed
    a shard: the address then goes on with bits of each row's own hash, so a key with
    most of the rows is split like any other bucket. A single row above the limit gets
    a shard of its own, the only kind that may exceed it. An empty table gives an empty
    result. A row's own hash follows its place in the stored table.
    """
    added = ["row_bytes", "shard", "shard_bytes"]
    kept = [c for c in rows.columns if c not in added]
    own = F.xxhash64(F.lit(1), "_place.file", "_place.row")
    address = F.shiftleft(F.shiftrightunsigned(F.xxhash64(*key_columns), 34), 30).bitwiseOR(
        F.shiftrightunsigned(own, 34))
    left = with_stored_place(rows, "_place").select(*kept, F.coalesce(size.cast("long"), F.lit(0).cast("long")).alias("row_bytes"),
                       address.alias("_address"))
    narrow = left.select(F.col("_address").alias("address"), F.col("row_bytes").alias("bytes"))
    shard = bytes_in = F.lit(None)
    for depth, page in enumerate(shard_directory(written(narrow, "shard-sizes"), most_bytes), 1):
        names = [f"_cell{depth}", f"_shard{depth}", f"_bytes{depth}"]
        cell = F.shiftrightunsigned("_address", ADDRESS_BITS - PAGE_BITS * depth)
        left = left.join(page.toDF(*names), cell == F.col(names[0]), "left")
        shard, bytes_in = F.coalesce(shard, names[1]), F.coalesce(bytes_in, names[2])
    return left.select(*kept, "row_bytes", shard.alias("shard"), bytes_in.alias("shard_bytes"))


def write_shards(rows: DataFrame, key_columns: list[str], size: Column, most_bytes: int, path: str) -> DataFrame:
    """Write whole ``rows`` to ``path``, a folder per shard, and return the written table.

    Shards and added columns are those of :func:`shard_rows`. The folder of shard 01 is
    named ``shard=s01``, so that no reader takes the name for a number or for null.
    """
    file = F.pmod(F.monotonically_increasing_id(), F.lit(SHARD_FILES))
    sharded = shard_rows(rows.withColumn("_file", file), key_columns, size, most_bytes)
    named = sharded.withColumn("shard", F.concat(F.lit("s"), "shard"))
    named.repartition("shard", "_file").drop("_file").write.partitionBy("shard").parquet(path)
    held = rows.sparkSession.read.schema(named.drop("_file").schema).parquet(path)
    return held.withColumn("shard", F.substring("shard", 2, ADDRESS_BITS)).select(sharded.drop("_file").columns)


def shard_directory(sizes: DataFrame, most_bytes: int) -> list[DataFrame]:
    """The directory of shards for a table ``address, bytes``, as a list of pages.

    Page n is indexed by the first ``n * PAGE_BITS`` bits of an address and tells the
    ``shard`` and its ``shard_bytes``; several cells may point to one shard. All rows
    start in one bucket, and only buckets over ``most_bytes`` split on another bit. A
    bucket that is still too large where a page ends has no entry there; its rows alone
    are summed again for the next page.
    """
    pages, left = [], sizes
    for bits in range(PAGE_BITS, ADDRESS_BITS + 1, PAGE_BITS):
        cell = F.shiftrightunsigned("address", ADDRESS_BITS - bits)
        cells = left.groupBy(cell.alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        shallowest = 0 if bits == PAGE_BITS else bits - PAGE_BITS + 1
        leveled = written(cells, "shard-cells").withColumn(
            "depth", F.explode(F.sequence(F.lit(shallowest), F.lit(bits)))).withColumn(
            "prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
        fits = (F.col("shard_bytes") <= most_bytes) | (F.col("members") == 1) | F.lit(bits == ADDRESS_BITS) & (
            F.col("depth") == bits)
        buckets = leveled.groupBy("depth", "prefix").agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("members")).where(fits)
        first = F.min(F.struct("depth", "prefix", "shard_bytes"))
        name = F.when(F.col("first.depth") == 0, "").otherwise(
            F.expr("lpad(bin(first.prefix), first.depth, '0')"))
        page = written(leveled.join(buckets, ["depth", "prefix"]).groupBy("cell").agg(first.alias("first"))
                       .select("cell", name.alias("shard"), F.col("first.shard_bytes").alias("shard_bytes")),
                       "shard-page")
        pages.append(page)
        left = left.join(page, cell == F.col("cell"), "left_anti")
        if left.isEmpty():
            break
        left = written(left, "shard-rest")
    return pages
