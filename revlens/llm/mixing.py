"""Mixing sources to target weights by Sainte-Lague apportionment of equal-token blocks.

Sources share out the blocks of the mix by highest quotients, and then each
source's blocks are shared out over its shards in the same way.  A shard lays
its documents out in a seeded order and gives the leading blocks of that stream,
after as many full passes as its quota holds.  What is above a shard's limit goes to
the source's other shards.

A text's size is its number of words between ASCII white space; null and blank
texts have size 0 and are never taken.  The null source is a source of its own.
Repeated rows are documents of their own.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Most words in a block; blocks are smaller where a source's target would hold only a few.
BLOCK_TOKENS = 64
LEAST_BLOCKS = 16
WEIGHTS = (5.0, 2.0, 1.0)
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str, quota: str) -> DataFrame:
    """Share each group's ``seats`` out to its rows by Sainte-Lague's highest quotients.

    A party's k-th seat has the quotient votes / (2k - 1).  Rounding the
    proportional shares gives all seats but a few: at most half as many as there
    are parties are still to be given or taken back, again by quotient.  Ties go
    to the party that comes first by ``party``.
    """
    own = Window.partitionBy(*group)
    share = F.col(votes) / F.col("_votes")
    start = parties.withColumn("_votes", F.sum(votes).over(own).cast("double")).withColumn(
        "_start", F.when(F.col("_votes") > 0, F.floor(F.col(seats) * share + 0.5)).otherwise(0)
    )
    open_seats = start.withColumn("_open", F.col(seats) - F.sum("_start").over(own))
    # A party can move by its share of the open seats and one more; each such seat is a candidate.
    steps = F.ceil(F.abs("_open") * share).cast("int") + 1
    candidates = open_seats.where((F.col("_open") != 0) & (F.col("_votes") > 0)).select(
        *group, "party", votes, "_start", "_open", F.explode(F.sequence(F.lit(1), steps)).alias("_step")
    )
    seat = F.when(F.col("_open") > 0, F.col("_start") + F.col("_step")).otherwise(F.col("_start") - F.col("_step") + 1)
    quotient = F.col(votes) / (2 * seat - 1)
    best_first = F.when(F.col("_open") > 0, -quotient).otherwise(quotient)
    moved = (
        candidates.where(seat >= 1)
        .withColumn("_rank", F.row_number().over(own.orderBy(best_first, "party", "_step")))
        .where(F.col("_rank") <= F.abs("_open"))
        .groupBy(*[F.col(c).alias(f"_{c}") for c in (*group, "party")])
        .agg(F.sum(F.signum("_open")).cast("long").alias("_moved"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*group, "party")]
    return start.join(moved, same, "left").select(
        *parties.columns, (F.col("_start") + F.coalesce("_moved", F.lit(0))).alias(quota)
    )


def source_targets(sources: DataFrame, weights=WEIGHTS, most: float = 3.0) -> DataFrame:
    """Add each source's ``target``: its weight's share of all words, at most ``most`` times its own.

    ``weights`` repeat over the sources in code-point order, null last.  What a
    limited source leaves is shared out again by weight.  The windows hold one
    row for each source.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("limit", most * F.col("source_size"))
    # Sources reach their limits in the order of limit / weight.  `level` is the words per weight
    # that remain for a source and those after it, if all before it are at their limits.  The first
    # level that keeps its own source within the limit is the right one, and the highest that does.
    order = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(after))
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    level = F.coalesce(F.max(free).over(everything), F.lit(float("inf")))
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))).drop("weight", "limit", "level")


def within_limits(shards: DataFrame) -> DataFrame:
    """Add ``quota``: the words ``dealt`` to a shard up to its ``limit``, and its part of what others of its source can't take.

    The shards with the most room take it first.
    """
    own = Window.partitionBy("source")
    room = F.greatest(F.lit(0), F.col("limit") - F.col("dealt"))
    over = F.sum(F.greatest(F.lit(0), F.col("dealt") - F.col("limit"))).over(own)
    filled = F.sum("_room").over(own.orderBy(F.desc("_room"), "shard").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_room")
    more = F.greatest(F.lit(0), F.least("_room", F.col("_over") - F.col("_filled")))
    spread = shards.withColumn("_room", room).withColumn("_over", over).withColumn("_filled", filled)
    return spread.withColumn("quota", F.least("dealt", "limit") + more).drop("_room", "_over", "_filled")


def mix(
    documents: DataFrame, weights=WEIGHTS, most: float = 3.0, block_tokens: int = BLOCK_TOKENS, seed: int = SEED, also: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to doc_id, source and the columns ``also``.

    ``taken`` is how many of the document's words the mix takes, repeats
    counted: at most ``most`` times its size.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), *also))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, most))
    total, least = targets.agg(F.sum("source_size"), F.min(F.when(F.col("target") > 0, F.col("target")))).first()
    total, block_tokens = total or 0, max(1, min(block_tokens, int((least or 0) / LEAST_BLOCKS)))
    # The number of a source's shards grows with the square root of its size, and so does a shard: each holds many blocks.
    shards = targets.select(F.col("source").alias("_source"), (1 + F.floor(F.sqrt("source_size") / 80)).alias("_shards"))
    # Documents without an id are told apart by the other columns.
    place = lambda first, *more: F.xxhash64(F.lit(first), "doc_id", *more, *[F.when(F.col("doc_id").isNull(), F.col(c)) for c in also])
    placed = sized.join(shards, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "shard", F.pmod(place(seed, "size"), "_shards").cast("int")
    ).drop("_source", "_shards")

    quotas = apportion(
        targets.withColumn("party", F.col("source")).withColumn("all", F.lit(0))
        .withColumn("blocks", F.lit(round(total / block_tokens))),
        ["all"], "target", "blocks", "source_blocks",
    ).select("source", "source_size", "target", "source_blocks")
    by_shard = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    joined = by_shard.join(quotas.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    dealt = apportion(joined.withColumn("party", F.col("shard")), ["source"], "shard_size", "source_blocks", "shard_blocks")
    shard_quotas = within_limits(
        dealt.withColumn("dealt", F.col("shard_blocks") * block_tokens).withColumn("limit", (most * F.col("shard_size")).cast("long"))
    ).select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "source_size", "target", "shard_size", "quota")
    stream = Window.partitionBy("source", "shard").orderBy(place(seed + 1), "doc_id", "size", *also)
    laid_out = placed.withColumn("start", F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    passes = F.coalesce(F.expr("quota div nullif(shard_size, 0)"), F.lit(0))
    rest = F.col("quota") - passes * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return laid_out.join(
        shard_quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))
    ).select("doc_id", "source", "size", "source_size", "target", (passes * F.col("size") + part).cast("long").alias("taken"), *also)


def mixed_documents(documents: DataFrame, weights=WEIGHTS, most: float = 3.0) -> DataFrame:
    """The documents as the mix takes them: whole, and repeated as often as it takes them.

    A document that lies across the end of a shard's last block counts as taken
    if at least half of it is.  Every row is a document of its own, also where
    doc_id is null or repeated.
    """
    numbered = stored(documents.withColumn("_row", F.monotonically_increasing_id()))
    shares = mix(numbered, weights, most, also=("_row",))
    times = shares.select("_row", F.round(F.try_divide("taken", "size")).cast("int").alias("_times")).where("_times > 0")
    repeated = numbered.join(times, "_row").withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return repeated.select(*documents.columns)
