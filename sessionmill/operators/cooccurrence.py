"""Find item pairs that co-occur in at least two baskets, without a full self-join per basket.

Uses prefix filtering (Chaudhuri et al., ICDE 2006), with baskets ordered by size. An item's prefix
is all of its baskets except the largest. Two items that share two baskets must share one in their
prefixes, so candidates are generated only from prefixes, and the excluded baskets are checked with
one lookup per candidate. The largest basket overall yields no candidates, and in other baskets
only items that also appear in a larger basket do. The counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionmill.operators.joins import skew_join_aggregate
from sessionmill.sources.scratch import materialize


def find_frequent_pairs(memberships: DataFrame, tile_size: int = 512) -> DataFrame:
    """Return the item pairs (`item_a` < `item_b`) that share at least two baskets.

    `together` counts the baskets containing both items, and `either` those containing at least one.

    `memberships` must have non-null `basket` and `item` columns; duplicate rows count once. Each
    basket's self-join is distributed over the cluster in tiles of about `tile_size` items per side.
    """
    basket_items = materialize(memberships.select("basket", "item").distinct())
    with_sizes = skew_join_aggregate(
        basket_items, basket_items.groupBy("basket").count(), ["basket"]
    )
    item_stats = with_sizes.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.max(F.struct("count", "basket")).alias("largest"),
    )
    prefixes = materialize(
        skew_join_aggregate(
            basket_items, item_stats.filter(F.col("baskets") > 1), ["item"]
        )
        .filter(F.col("basket") != F.col("largest.basket"))
        .select("basket", F.struct("item", "baskets", "largest").alias("entry"))
    )
    candidates = (
        _generate_candidate_pairs(prefixes, tile_size).groupBy("a", "b").count()
    )

    # Of the two excluded baskets, only the smaller can contain both items.
    a, b = F.col("a"), F.col("b")
    a_has_smaller_basket = a["largest"] <= b["largest"]
    lookups = candidates.withColumns(
        {
            "basket": F.least(a["largest"], b["largest"])["basket"],
            "item": F.when(a_has_smaller_basket, b["item"]).otherwise(a["item"]),
        }
    )
    shared_count = F.col("count") + F.coalesce("found", F.lit(0))
    return (
        lookups.join(
            basket_items.withColumn("found", F.lit(1)), ["basket", "item"], "left"
        )
        .filter(shared_count > 1)
        .select(
            F.least(a["item"], b["item"]).alias("item_a"),
            F.greatest(a["item"], b["item"]).alias("item_b"),
            shared_count.alias("together"),
            (a["baskets"] + b["baskets"] - shared_count).alias("either"),
        )
    )


def _generate_candidate_pairs(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Return one row of entries `a` and `b` for each basket that is in both items' prefixes."""
    basket_sizes = prefixes.groupBy("basket").count().filter(F.col("count") > 1)
    num_bands = F.ceil(F.col("count") / tile_size)
    replicated = skew_join_aggregate(prefixes, basket_sizes, ["basket"]).select(
        "basket",
        "entry",
        F.pmod(F.xxhash64("entry.item"), num_bands),
        F.explode(F.sequence(F.lit(0), num_bands - 1)),
    )
    # The join fans out, so fix the partition count to stop AQE coalescing its input into few tasks.
    num_partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["basket", "band_a", "band_b"]
    left = replicated.toDF("basket", "a", "band_a", "band_b").repartition(
        num_partitions, *join_keys
    )
    right = replicated.toDF("basket", "b", "band_b", "band_a").hint("merge")
    return (
        left.join(right, join_keys)
        .filter(F.col("a.item") < F.col("b.item"))
        .select("a", "b")
    )
