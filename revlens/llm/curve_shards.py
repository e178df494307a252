"""Sharding along a Hilbert curve through several metadata dimensions.

Each dimension is quantised by its own quantiles.  Rows are ordered by their
cell's place on the Hilbert curve and cut into runs of equal row counts.  Every
shard then covers a compact region, so readers that filter on any of the
dimensions can skip most shards by their minimum and maximum values.

Nulls count as the lowest value of a dimension.  Rows of one cell are ordered by
a hash of the row, so a crowded cell spreads over as many runs as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import quantile_cuts, run_of, stored

SHARDS = 24
BITS = 4


def curve_place(cell: tuple[int, ...], bits: int) -> int:
    """A cell's index on the Hilbert curve through a grid of 2**bits cells a side.

    Goes down one level of the grid at a time: the cell's corner, seen through
    the turns and reflections made so far, gives the next bits in Gray-code order.
    """
    axes = list(cell)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(axes)):
            if axes[i] >> level & 1:
                axes[0] ^= below
            else:
                swap = (axes[0] ^ axes[i]) & below
                axes[0] ^= swap
                axes[i] ^= swap
    place = carry = 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            carry ^= axis >> level & 1
            place = place << 1 | carry
    return place


def text_rank(value: Column) -> Column:
    """A number that sorts as the text's first seven UTF-8 bytes."""
    head = F.substring(F.rpad(F.encode(value, "UTF-8"), 7, F.lit(b"\0")), 1, 7)
    return F.conv(F.hex(head), 16, 10).cast("long")


def with_curve_place(df: DataFrame, dimensions: dict[str, Column], bits: int = BITS) -> DataFrame:
    """Add ``curve_place``, the Hilbert index of each row's cell.

    The table of all cells has 2 ** (bits * dimensions) entries.
    """
    cell = F.lit(0)
    for dimension in dimensions.values():
        cell = cell * (1 << bits) + run_of(dimension, quantile_cuts(df, dimension, 1 << bits))
    side, count = 1 << bits, len(dimensions)
    places = [curve_place(tuple(n // side ** (count - 1 - i) % side for i in range(count)), bits) for n in range(side**count)]
    return df.withColumn("curve_place", F.get(F.lit(places), cell))


def cut_rows(df: DataFrame, order: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot``: consecutive rows by ``order``, with shard sizes at most one row apart."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The range partitioner samples its bounds; stored once, the runs stay as they are.
    runs = stored(df.repartitionByRange(parts, *order).withColumn("run", F.spark_partition_id()))
    counts = runs.groupBy("run").agg(F.count("*").alias("rows"))
    before = Window.partitionBy(F.lit(0)).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"), F.sum("rows").over(Window.partitionBy(F.lit(0))).alias("total"))
    place = F.row_number().over(Window.partitionBy("run").orderBy(*order)) + F.col("offset") - 1
    placed = runs.join(F.broadcast(offsets), "run").withColumn("place", place)  # one row for each run
    shard = F.expr(f"(place * {shards} + {shards - 1}) div total").cast("int")
    return (
        placed.withColumn("shard", F.least(shard, F.lit(shards - 1)))
        .withColumn("slot", F.col("place") - F.expr(f"(shard * total) div {shards}"))
        .drop("run", "offset", "total", "place")
    )


def document_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put all documents into shards by source, language and length."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    sized = stored(
        documents.select(
            "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            text_rank(F.col("source")).alias("source"), text_rank(F.col("lang")).alias("lang"),
        )
    )
    placed = with_curve_place(sized, {"source": F.col("source"), "lang": F.col("lang"), "size": F.col("size")})
    mixed = placed.withColumn("tie", F.xxhash64("doc_id", "text_crc32"))
    return cut_rows(mixed, ["curve_place", "tie", "doc_id"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
