"""Item co-occurrence within groups, e.g. movies liked by one user or products in one basket.

The input is a materialized table of distinct, non-null (`group`, `item`) memberships. All counts
are exact: no group is capped or sampled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.operators.joins import skew_join
from tallymill.operators.ranking import get_top_n
from tallymill.operators.rows import repartition_for_fanout
from tallymill.sources.folders import materialize

TILE_ITEMS = 512
# How many of the largest groups are encoded in a bitmask, which must fit in one long.
_MASKED_GROUPS = 63


def find_frequent_pairs(
    memberships: DataFrame, at_least: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the item pairs `a` < `b` that co-occur in `at_least` or more groups.

    Each row has the co-occurrence count `shared` and each item's group count in `a_groups` and
    `b_groups`.

    Pair generation is quadratic in group size, so the input is pruned first. Infrequent items are
    dropped. The largest groups are encoded as a bitmask per item, and co-occurrences in them are
    counted from the masks. These groups must still generate candidate pairs, but the prefix filter
    of Chaudhuri et al. (ICDE 2006) lets each item skip its `at_least - 1` largest groups, since a
    qualifying pair must share another group. The very largest groups therefore generate no pairs.
    """
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    group_bits = get_top_n(group_sizes, [desc("size"), "group"], _MASKED_GROUPS).select(
        "group", expr("shiftleft(1L, position - 1)").alias("bit")
    )
    with_bits = memberships.join(broadcast(group_bits), "group", "left")
    frequent_items = materialize(
        with_bits.groupBy("item")
        .agg(count("*").alias("groups"), zeroifnull(bit_or("bit")).alias("mask"))
        .filter(col("groups") >= at_least)
    )
    is_unmasked = col("bit").isNull()
    num_larger_groups = bit_count(col("mask").bitwiseAND(col("bit") - 1))
    pruned = skew_join(with_bits, frequent_items, ["item"]).filter(
        is_unmasked | (num_larger_groups >= at_least - 1)
    )
    member = struct("item", "groups", "mask").alias("member")
    weighted = skew_join(pruned, group_sizes.filter(col("size") > 1), ["group"]).select(
        "group", member, "size", is_unmasked.cast("int").alias("weight")
    )
    return _count_shared_groups(weighted, tile_items).filter(col("shared") >= at_least)


def compute_set_signatures(
    memberships: DataFrame, key_col: str, element_col: str
) -> DataFrame:
    """Compute a `signature` per `key_col`, equal for keys with the same set of `element_col`.

    The signature is the set's `size` plus 128 bits of hashes, so no set has to be collected.
    """
    digests = (
        bit_xor(xxhash64(lit(seed), element_col)).alias(f"digest_{seed}")
        for seed in (0, 1)
    )
    return memberships.groupBy(key_col).agg(
        struct(count("*").alias("size"), *digests).alias("signature")
    )


def _count_shared_groups(members: DataFrame, tile_items: int) -> DataFrame:
    """Count the groups shared by items `a` < `b`: their summed `weight` plus the bitmask overlap.

    Each group is hashed into buckets (`strip`) of about `tile_items` items. Each pair of buckets
    forms a tile that any task can process, and a tile's pairs feed directly into that task's
    partial aggregation. Each `member` carries its own group count and mask, so pairs need no join.
    """
    num_buckets = ceil(col("size") / tile_items)
    bucketed = members.withColumn(
        "strip", pmod(xxhash64("member.item"), num_buckets)
    ).withColumn("partner", explode(sequence(lit(0), num_buckets - 1)))
    tiled = bucketed.withColumns(
        {"low": least("strip", "partner"), "high": greatest("strip", "partner")}
    )
    member = col("member")
    member_lists = [
        collect_list(when(col("strip") == col(side), member)).alias(f"{side}_items")
        for side in ("low", "high")
    ]
    tiles = (
        repartition_for_fanout(tiled, "group", "low", "high")
        .groupBy("group", "low", "high", "weight")
        .agg(*member_lists)
    )
    left, right = col("one"), col("other")
    is_ordered = left["item"] < right["item"]
    pair_cols = [
        when(is_ordered, first[field]).otherwise(second[field]).alias(name + suffix)
        for field, suffix in (("item", ""), ("groups", "_groups"))
        for name, first, second in (("a", left, right), ("b", right, left))
    ]
    mask_overlap = bit_count(left["mask"].bitwiseAND(right["mask"]))
    return (
        tiles.withColumn("one", explode("low_items"))
        .withColumn("other", explode("high_items"))
        .filter((col("low") != col("high")) | is_ordered)
        .groupBy(*pair_cols)
        .agg((F.sum("weight") + F.max(mask_overlap)).alias("shared"))
        .select("a", "b", "shared", "a_groups", "b_groups")
    )


def find_frequent_triples(
    memberships: DataFrame, pairs: DataFrame, at_least: int
) -> DataFrame:
    """Return the unordered item triples (`a`, `b`, `c`) that co-occur in `at_least` or more groups.

    `pairs` is the materialized result of `find_frequent_pairs`, and the output columns follow the
    same pattern. Only triangles of frequent pairs can qualify, so only those are searched: the cost
    of a large group depends on the candidates it contains, not on the cube of its size. Groups with
    the same candidate items are deduplicated and searched once.
    """
    candidates = materialize(_find_triangles(pairs))
    candidate_items = candidates.select(
        explode(array("a", "b", "c")).alias("item")
    ).distinct()
    pruned = skew_join(memberships, candidate_items, ["item"], "left_semi")
    by_signature = compute_set_signatures(pruned, "group", "item").groupBy("signature")
    representatives = by_signature.agg(
        F.min("group").alias("group"), count("*").alias("copies")
    )
    deduplicated = materialize(
        skew_join(pruned, representatives.drop("signature"), ["group"])
    )
    itemsets = deduplicated.withColumnRenamed("item", "a")
    for *prefix_cols, next_col in (["a", "b"], ["a", "b", "c"]):
        group_items = deduplicated.select("group", col("item").alias(next_col))
        extended = skew_join(
            itemsets, candidates.select(*prefix_cols, next_col).distinct(), prefix_cols
        )
        itemsets = extended.join(group_items, ["group", next_col], "left_semi")
    triple_counts = itemsets.groupBy("a", "b", "c").agg(F.sum("copies").alias("shared"))
    return triple_counts.filter(col("shared") >= at_least).join(
        candidates, ["a", "b", "c"]
    )


def _find_triangles(pairs: DataFrame) -> DataFrame:
    """Return the triples whose three pairs are all frequent, least frequent item first.

    Directing each edge from the less frequent item to the more frequent one keeps a high-degree
    item out of the middle of a path, where the join would pair up all of its neighbours.
    """
    endpoints = [
        struct(col(f"{side}_groups").alias("groups"), col(side).alias("item"))
        for side in "ab"
    ]
    source = least(*endpoints)
    target = greatest(*endpoints)
    directed_edges = pairs.select(
        source["item"], target["item"], source["groups"], target["groups"]
    )
    ab_edges = directed_edges.toDF("a", "b", "a_groups", "b_groups")
    bc_edges = directed_edges.toDF("b", "c", "b_groups", "c_groups").drop("b_groups")
    ac_edges = directed_edges.toDF("a", "c", "a_groups", "c_groups")
    return ab_edges.join(bc_edges, "b").join(ac_edges, ["a", "c"], "left_semi")
