"""Count item pairs that co-occur in multiple baskets, avoiding full pair expansion of very large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import union_by_name
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranks import top_n_per_group
from tallyhouse.sources.scratch import ScratchSpace


def count_cooccurring_pairs(
    contents: DataFrame,
    scratch: ScratchSpace,
    tile_size: int = 256,
    giants_per_group: int = 8,
) -> DataFrame:
    """Return exact counts for item pairs that co-occur in at least two baskets of a group.

    `contents` must have distinct (`group`, `basket`, `item`) rows and is scanned several times. The result has
    `group`, `item_a` and `item_b` (with `item_a` < `item_b`), and the number of baskets containing both items
    (`both`), the first (`holders_a`) and the second (`holders_b`). It depends on tables materialized in `scratch`.

    Items that appear in only one basket are filtered out first. Large baskets (more than `tile_size` items) are never
    expanded as a whole, regardless of how many there are: only items that also appear in another large basket are
    paired, in tiles that run as separate tasks. Their remaining pairs can only qualify by also occurring in a small
    basket, so they are resolved with a lookup.

    The top `giants_per_group` large baskets by size ("giant" baskets) would still generate pairs for all items shared
    with other large baskets. To avoid this, each item stores a short array of the giant baskets containing it, which
    is used to add their contribution to each pair's count. Only the pairwise intersections of giant baskets are
    expanded, since every pair in an intersection qualifies.
    """
    large_baskets = scratch.keep(
        _find_large_baskets(contents, tile_size, giants_per_group)
    )
    basket_items = skew_aware_join(contents, large_baskets, ["group", "basket"]).fillna(
        {"tiles": 1, "is_giant": False}
    )
    is_giant = F.col("is_giant")
    is_large = F.col("tiles") > 1
    items = basket_items.groupBy("group", "item").agg(
        F.count("*").alias("holders"),
        F.collect_list(F.when(is_giant, F.col("basket"))).alias("giants"),
        F.when(
            F.count_if(is_large) == 1,
            F.max(F.when(is_large & ~is_giant, F.col("basket"))),
        ).alias("sole"),
    )
    items = scratch.keep(items.filter(F.col("holders") > 1))

    shared_items = skew_aware_join(
        basket_items.filter(~is_giant),
        items.select("group", "item", "sole"),
        ["group", "item"],
        "inner",
    )
    items_to_pair = shared_items.filter(~is_large | F.col("sole").isNull())
    pairs = (
        _tiled_pairs(
            union_by_name([items_to_pair, _intersect_giant_baskets(items, tile_size)])
        )
        .groupBy("group", "item_a", "item_b")
        .agg(F.count_if(F.col("overlaps_with").isNull()).alias("both"))
    )
    for side in "ab":
        item_stats = items.withColumnsRenamed(
            {name: f"{name}_{side}" for name in items.columns[1:]}
        )
        pairs = skew_aware_join(pairs, item_stats, ["group", f"item_{side}"], "inner")
    giant_basket_count = F.size(F.array_intersect("giants_a", "giants_b"))
    return (
        _flag_pairs_in_sole_basket(pairs, basket_items.filter(is_large & ~is_giant))
        .withColumn(
            "both", F.col("both") + giant_basket_count + F.coalesce("in_sole", F.lit(0))
        )
        .filter(F.col("both") > 1)
        .select("group", "item_a", "item_b", "both", "holders_a", "holders_b")
    )


def _flag_pairs_in_sole_basket(
    pairs: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add `in_sole`: 1 if the only large basket containing one item (`sole`) also contains the other, else null."""
    other_item = F.when(F.col("sole_a").isNull(), F.col("item_a")).otherwise(
        F.col("item_b")
    )
    keyed_pairs = pairs.withColumns(
        {"basket": F.coalesce("sole_a", "sole_b"), "item": other_item}
    )
    join_keys = ["group", "basket", "item"]
    return skew_aware_join(
        keyed_pairs,
        large_basket_items.select(*join_keys, F.lit(1).alias("in_sole")),
        join_keys,
    )


def _find_large_baskets(
    contents: DataFrame, tile_size: int, giants_per_group: int
) -> DataFrame:
    """Return baskets with more than `tile_size` items, with their tile count (`tiles`) and an `is_giant` flag."""
    large_baskets = (
        contents.groupBy("group", "basket").count().filter(F.col("count") > tile_size)
    )
    giant_baskets = top_n_per_group(
        large_baskets, ["group"], [F.desc("count"), F.asc("basket")], giants_per_group
    )
    return large_baskets.join(giant_baskets, large_baskets.columns, "left").select(
        "group",
        "basket",
        F.ceil(F.col("count") / tile_size).alias("tiles"),
        F.col("place").isNotNull().alias("is_giant"),
    )


def _intersect_giant_baskets(items: DataFrame, tile_size: int) -> DataFrame:
    """Return each pairwise intersection of giant baskets as a synthetic basket keyed by `basket` and `overlaps_with`."""
    intersection_keys = ["group", "basket", "overlaps_with"]
    shared_items = (
        items.withColumn("basket", F.explode("giants"))
        .withColumn("overlaps_with", F.explode("giants"))
        .filter(F.col("basket") < F.col("overlaps_with"))
        .select(*intersection_keys, "item")
    )
    tile_counts = shared_items.groupBy(*intersection_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    return skew_aware_join(shared_items, tile_counts, intersection_keys, "inner")


def _tiled_pairs(contents: DataFrame) -> DataFrame:
    """Hash each basket's items into `tiles` buckets and generate item pairs within and across those tiles."""
    own_tile = F.col("own_tile")
    other_tile = F.col("other_tile")
    tile_pair_keys = ["group", "basket", "overlaps_with", "low", "high"]
    # Set the partition count explicitly: tiles are small before pair expansion, so AQE would coalesce them into a few tasks.
    num_partitions = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        contents.withColumn("own_tile", F.pmod(F.xxhash64("item"), F.col("tiles")))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {
                "low": F.least(own_tile, other_tile),
                "high": F.greatest(own_tile, other_tile),
            }
        )
        .repartition(num_partitions, *tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .agg(F.collect_list(F.struct("item", own_tile)).alias("members"))
        .withColumn("a", F.explode("members"))
        .withColumn("b", F.explode("members"))
        .filter(F.col("a.item") < F.col("b.item"))
        .filter(
            (F.col("low") == F.col("high"))
            | (F.col("a.own_tile") != F.col("b.own_tile"))
        )
        .select(
            "group",
            "overlaps_with",
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
        )
    )
