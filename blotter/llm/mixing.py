"""Mix the documents of several sources in given proportions.

The words of a source are laid end to end and cut into blocks of one length. A source's target is a number of words, so
it fills so many slots of the mix, the last one in part. Each slot goes to an output shard at random: how many blocks
of each source a shard gets is a multinomial draw. A pseudorandom permutation of the source's block numbers says which
block fills which slot, and slots meet their blocks by number. Once all blocks are used, another permutation follows.

Everything follows from seeds, ids and sizes, so reruns agree. Texts are only read to count their words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.keys import rank_keys
from blotter.session import stored

WORD = r"[^\x20\x09-\x0D]++"
# Weights of the sources in the order of their names, over and over.
WEIGHTS = (3, 1, 2)
# Words of the mix, as a share of all words; and how often a source is repeated at most.
SHARE = 1.5
REPEATS = 2
BLOCK = 128
SHARD_BLOCKS = 1 << 13
SEED = 11

# Each round of the permutation swaps about half of all numbers with a partner.
_ROUNDS = 24
# Slots that one row stands for before they are dealt to the tasks that number them.
_RUN = 1 << 14


def permuted(number: Column, count: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``count - 1``, one for each ``key``, sends ``number``.

    In every round all numbers are paired by their sum, and a hash of the larger one of a pair says if the two swap places.
    """

    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), count) - x, count)
        return F.when(F.xxhash64(*key, turn, F.greatest(x, partner)) % 2 == 0, x).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), number.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``number`` and ``target`` of each source, from ``source`` and ``size`` of documents.

    The sources share ``share`` times all words by weight, in the order of their names by code point, null last. None gets
    more than ``repeats`` times its own words; what it can't take is shared again by the others.
    """
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), "sources")
    ranks = rank_keys(sources.where("source is not null").select("source"), "source", key="number").select(F.col("source").alias("name"), "number")
    numbered = sources.join(ranks, F.col("source") == F.col("name"), "left").drop("name")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    last = F.lit(sources.where("source is not null").count() + 1)
    numbered = numbered.withColumn("number", F.coalesce("number", last)).withColumn("weight", weight).withColumn("most", F.lit(float(repeats)) * F.col("source_size"))
    numbered = stored(numbered, "sources")

    wanted = share * (numbered.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        above = F.col("weight") * level > F.col("most")
        taken, open_weight, now = numbered.agg(F.sum(F.when(above, F.col("most"))), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if now == full or not open_weight:
            break
        level, full = (wanted - (taken or 0.0)) / open_weight, now
    return numbered.withColumn("target", F.least("most", F.col("weight") * (level if open_weight else math.inf))).drop("weight", "most")


def block_slots(targets: DataFrame, block: int = BLOCK, seed: int = SEED) -> DataFrame:
    """The mix: ``shard``, ``number`` of the source, ``turn`` (how often its blocks were used up before), ``block`` and ``words``, the words taken from the block's start.

    Shards hold about ``SHARD_BLOCKS`` blocks; their order within a shard is free.
    """
    total = targets.agg(F.sum(F.ceil(F.col("target") / block))).first()[0] or 0
    shards = 1 + total // SHARD_BLOCKS
    words = F.col("words_of_all") - F.col("turn") * F.col("source_size")
    turns = (
        targets.select("number", "source_size", F.round("target").cast("long").alias("words_of_all"))
        .where("words_of_all > 0")
        .select("*", F.explode(F.expr("sequence(0L, (words_of_all - 1) div source_size)")).alias("turn"))
        .withColumn("turn_words", F.least("source_size", words))
    )
    runs = turns.select("number", "turn", "source_size", "turn_words", F.explode(F.expr(f"sequence(0L, (turn_words - 1) div {block}, {_RUN}L)")).alias("run"))
    runs = runs.repartition(1 + total // _RUN, "number", "turn", "run")
    slots = runs.select("*", F.explode(F.expr(f"sequence(run, least(run + {_RUN - 1}, (turn_words - 1) div {block}))")).alias("slot"))
    # The last block, which may be short, keeps its place, so that all slots before the last one are full.
    whole = F.expr(f"source_size div {block}")
    at = F.when(F.col("slot") < whole, permuted(F.col("slot"), whole, F.lit(seed), F.col("number"), F.col("turn"))).otherwise(F.col("slot"))
    shard = F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "number", "turn", "slot"), F.lit(shards))
    taken = F.least(F.lit(block).cast("long"), F.col("turn_words") - F.col("slot") * block)
    return slots.select(shard.alias("shard"), "number", "turn", at.alias("block"), taken.alias("words"))


def laid_end_to_end(docs: DataFrame, documents: int) -> DataFrame:
    """``docs`` with ``start``, the number of words of the same source before each document.

    Documents are added up in about as many groups as each group has documents.
    """
    grouped = docs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(math.isqrt(documents) + 1)))
    before = Window.partitionBy("number", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = grouped.groupBy("number", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.select("number", "part", (F.sum("part_size").over(earlier) - F.col("part_size")).alias("earlier"))
    summed = grouped.withColumn("start", F.sum("size").over(before) - F.col("size")).join(parts, ["number", "part"])
    return summed.withColumn("start", F.col("start") + F.col("earlier")).drop("part", "earlier")


def mixed_pieces(placed: DataFrame, slots: DataFrame, block: int = BLOCK, unused: bool = False) -> DataFrame:
    """Each run of words that the mix takes from a document: the document's columns, ``shard``, ``turn``, ``block``, and ``first`` and ``words`` in the document.

    With ``unused``, runs that no slot takes are there too, with 0 words.
    """
    blocks = placed.where("size > 0").select("*", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})")).alias("block"))
    # Slots are made from a small table of sources, from which Spark would take them for few enough to broadcast.
    met = blocks.join(slots.hint("merge"), ["number", "block"], "left" if unused else "inner")
    first = F.greatest(F.lit(0).cast("long"), F.col("block") * block - F.col("start"))
    end = F.least("size", F.col("block") * block + F.coalesce("words", F.lit(0)) - F.col("start"))
    runs = met.withColumn("first", first).withColumn("words", F.greatest(end - F.col("first"), F.lit(0).cast("long")))
    return runs if unused else runs.where("words > 0")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS, block: int = BLOCK, seed: int = SEED) -> DataFrame:
    """How many words of each row of ``docs`` a mix of its sources takes, with the row's size, its source's size and target.

    ``docs`` has doc_id, text and source; other columns are not looked at. Words are divided by ASCII blanks. Documents
    without a source are a source of their own. A null or empty text has size 0 and nothing is taken from it. Repeated
    rows count one by one. No document gives more than ``repeats`` times its words.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = stored(source_targets(sized, weights, share, repeats), "targets")
    documents = targets.agg(F.sum("documents")).first()[0] or 0
    of_source = targets.select(F.col("source").alias("name"), "number", "source_size", "target")
    known = sized.join(of_source, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    pieces = mixed_pieces(laid_end_to_end(known, documents), block_slots(targets, block, seed), block, unused=True)
    columns = ["doc_id", "size", "source_size", "target"]
    # Documents with words start at different places of their source.
    taken = pieces.groupBy("number", "start", *columns, "source").agg(F.sum("words").alias("taken")).select(*columns, "taken", "source")
    return taken.union(known.where("size = 0").select(*columns, F.lit(0).cast("long"), "source"))
