"""Address audits: frequent addresses, near-duplicate spellings and their groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators import components
from blotter.functions.columns import normalize_address

# Largest edit distance of a near-duplicate pair.
MAX_EDITS = 2
# About so many variants are sorted in one task, however many names there are.
VARIANTS_PER_TASK = 1_000_000


def address_names(feed: DataFrame) -> DataFrame:
    """Each line's normalized address, nulls included, as ``location_name``."""
    return feed.select(normalize_address("location").alias("location_name"))


def heavy_hitter_addresses(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses carrying at least ``share`` of all lines, with their line counts.

    Counts are exact: each task counts its own lines per address before the shuffle, so
    an address holding a third of the feed moves as one row per task. The line total is
    a single number read on the driver (a count that reads no columns).
    """
    total = feed.count()
    counts = address_names(feed).groupBy("location_name").agg(F.count(F.lit(1)).alias("line_estimate"))
    return counts.where(F.col("location_name").isNotNull() & (F.col("line_estimate") >= F.lit(share * total)))


def leading_token(name: Column) -> Column:
    """Text up to the first space after dropping leading spaces (the house number)."""
    return F.substring_index(F.ltrim(name), " ", 1)


def deletion_variants(names: DataFrame, name: str = "location_name") -> DataFrame:
    """``names`` with one row per string reachable from ``name`` by deleting at most two characters.

    Positions (i, j), 0 <= i <= j <= length, select the deletions: (0, 0) keeps the name,
    (0, j) deletes character j, and i < j deletes both. The positions are exploded and
    each variant is a plain substring concatenation, all inside generated code.
    Repeated letters give repeated variants; callers deduplicate what they derive.
    """
    x = F.col(name)
    n = F.char_length(x)
    with_i = names.withColumn("_i", F.explode(F.sequence(F.lit(0), n)))
    with_j = with_i.withColumn("_j", F.explode(F.sequence(F.col("_i"), n))).where(
        (F.col("_i") == 0) | (F.col("_i") < F.col("_j"))
    )
    i, j = F.col("_i"), F.col("_j")
    one = F.concat(F.substring(x, F.lit(1), j - 1), F.substring(x, j + 1, F.lit(1 << 30)))
    two = F.concat(
        F.substring(x, F.lit(1), i - 1),
        F.substring(x, i + 1, j - i - 1),
        F.substring(x, j + 1, F.lit(1 << 30)),
    )
    variant = F.when(j == 0, x).when(i == 0, one).otherwise(two)
    return with_j.withColumn("variant", variant).drop("_i", "_j")


def near_duplicate_addresses(feed: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of distinct normalized names with equal leading tokens and edit distance <= 2.

    Two strings within edit distance k share a string reachable from each by at most k
    deletions. So each name is expanded to its deletion variants and names meet only
    through a shared (leading token, variant) key; candidates are then verified with
    Spark's bounded Levenshtein distance. No block of names is paired exhaustively, and
    names alone in their token block are never expanded.
    """
    if max_edits != MAX_EDITS:
        raise ValueError("the deletion variants are built for two edits")
    names = (
        address_names(feed)
        .where(F.col("location_name").isNotNull())
        .distinct()
        .withColumn("token", leading_token(F.col("location_name")))
    )
    shared = names.groupBy("token").count().where(F.col("count") > 1).select("token")
    expanded = names.join(shared, "token", "left_semi").select("location_name")
    length = F.char_length("location_name")
    variants = expanded.agg(F.sum(length * (length + 1) / 2 + 1)).first()[0] or 0
    tasks = int(variants // VARIANTS_PER_TASK) + 1
    # Variant rows cross one shuffle, into a window per key of token and variant that keeps
    # only keys held by two different names. Most keys belong to a single name, so the
    # rows that meet are few; they are checkpointed and self-joined from there. A key is a
    # hash: two that fall together only add a candidate.
    per_key = Window.partitionBy("key")
    meeting = (
        deletion_variants(expanded)
        .select(F.xxhash64(leading_token(F.col("location_name")), "variant").alias("key"), "location_name")
        .repartition(tasks, "key")
        .withColumn("_lo", F.min("location_name").over(per_key))
        .withColumn("_hi", F.max("location_name").over(per_key))
        .where(F.col("_lo") < F.col("_hi"))
        .select("key", "location_name")
        .checkpoint(eager=True)
    )
    a = meeting.select(F.col("location_name").alias("name_a"), "key")
    b = meeting.select(F.col("location_name").alias("name_b"), "key")
    # Pinned to a sort-merge join: both sides grow with the data and the planner
    # underestimates exploded rows; adaptive execution splits a skewed key.
    candidates = (
        a.join(b.hint("merge"), "key")
        .where((F.col("name_a") < F.col("name_b")) & (leading_token(F.col("name_a")) == leading_token(F.col("name_b"))))
        .select("name_a", "name_b")
        .distinct()
    )
    scored = candidates.withColumn("distance", F.levenshtein("name_a", "name_b", max_edits))
    return scored.where(F.col("distance") >= 1).select("name_a", "name_b", F.col("distance").cast("int"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component; returns (node, label).

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (undirected).
    """
    found = components.connected_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return nodes.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def address_match_groups(pairs: DataFrame, feed: DataFrame) -> DataFrame:
    """Every normalized name with the smallest name of its near-duplicate group and the group size.

    Names without pairs form groups of one.
    """
    names = address_names(feed).where(F.col("location_name").isNotNull()).select(F.col("location_name").alias("node")).distinct()
    linked = pairs.select(F.col("name_a").alias("src"), F.col("name_b").alias("dst")).checkpoint(eager=True)
    linked_nodes = linked.select(F.col("src").alias("node")).unionByName(linked.select(F.col("dst").alias("node"))).distinct()
    labels = connected_components(linked_nodes, linked)
    all_labels = names.join(labels, "node", "left").select(
        F.col("node").alias("location_name"), F.coalesce("label", "node").alias("group_name")
    )
    sizes = all_labels.groupBy("group_name").agg(F.count(F.lit(1)).alias("group_size"))
    return all_labels.join(sizes, "group_name").select("location_name", "group_name", "group_size")
