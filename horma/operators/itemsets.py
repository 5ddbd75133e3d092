"""Exact frequent itemset mining, extending itemsets one item at a time.

Within a basket, an itemset is only extended by items that are themselves frequent with its prefix,
and candidates are pre-aggregated before the shuffle. The largest baskets are never expanded: an
itemset found in n baskets occurs in at least one outside the n - 1 largest, so those only add to
the support of itemsets found elsewhere, through a bitmask with one bit each. The cost of a single
sale that holds a third of all line items is therefore linear in its size. Other large baskets are
split into blocks, and each pair of blocks is expanded by its own task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from horma.operators.rows import union_by_name
from horma.runtime import settle, settle_as_table

BLOCK_ITEMS = 256

_MASK_BITS = 63


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int | None = None
) -> DataFrame:
    """Find all itemsets that occur in at least `min_baskets` baskets, from (`basket`, `item`) rows.

    Returns the sorted `items` of each itemset, including singletons, its support count as
    `baskets`, and the total basket count as `all_baskets`.
    """
    basket_sizes = settle(basket_items.groupBy("basket").count())
    by_size = basket_sizes.orderBy(desc("count"), "basket")
    largest_baskets = [
        row["basket"] for row in by_size.take(min(min_baskets - 1, _MASK_BITS))
    ]
    singletons = settle_as_table(
        _frequent_items(basket_items, largest_baskets, min_baskets)
    )

    levels = [singletons]
    n_blocks = ceil(col("count") / BLOCK_ITEMS).alias("blocks")
    multi_block_baskets = settle_as_table(
        basket_sizes.select("basket", n_blocks).where("blocks > 1")
    )
    occurrences = (
        basket_items.where(~col("basket").isin(largest_baskets))
        .join(singletons, "item")
        .join(multi_block_baskets, "basket", "left")
        .fillna({"blocks": 1})
    )
    while len(levels) != max_size and not levels[-1].isEmpty():
        candidates = extend_itemsets(occurrences)
        frequent = settle_as_table(
            candidates.groupBy("prefix", "item", "mask")
            .agg((count("*") + bit_count("mask")).alias("baskets"))
            .where(col("baskets") >= min_baskets)
        )
        levels.append(frequent)
        occurrences = candidates.join(frequent, ["prefix", "item"], "left_semi")
    return union_by_name(levels).select(
        concat("prefix", array("item")).alias("items"),
        "baskets",
        lit(basket_sizes.count()).cast("bigint").alias("all_baskets"),
    )


def _frequent_items(
    basket_items: DataFrame, largest_baskets: list, min_baskets: int
) -> DataFrame:
    """Return the frequent 1-itemsets, each with a `mask` of the largest baskets that contain it."""
    bits = [
        when(col("basket") == basket, 1 << i)
        for i, basket in enumerate(largest_baskets)
    ]
    mask = bit_or(coalesce(*bits, lit(0)).cast("bigint"))
    return (
        basket_items.distinct()
        .groupBy("item")
        .agg(count("*").alias("baskets"), mask.alias("mask"))
        .where(col("baskets") >= min_baskets)
        .withColumn("prefix", array_repeat("item", 0))
    )


def extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate candidate (k + 1)-itemsets by pairing a basket's k-itemsets that share a prefix."""
    block = pmod(xxhash64("item"), "blocks").alias("block")
    prefix_groups = settle(
        occurrences.groupBy("basket", "blocks", "prefix", block)
        .agg(collect_set(struct("item", "mask")).alias("ends"))
        .where((size("ends") > 1) | (col("blocks") > 1))
    )
    multi_block = prefix_groups.where("blocks > 1")
    join_keys = ["basket", "blocks", "prefix", "block", "partner"]
    n_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left = multi_block.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    right = left.withColumns({"block": col("partner"), "partner": col("block")})
    block_pairs = left.repartition(n_partitions, *join_keys).join(
        right.withColumnRenamed("ends", "others"), join_keys
    )
    return (
        union_by_name(
            [
                prefix_groups.where("blocks = 1").withColumn("others", col("ends")),
                block_pairs,
            ]
        )
        .select("*", explode("ends").alias("end"))
        .select("basket", "blocks", "prefix", "end", explode("others").alias("next"))
        .where(col("end.item") < col("next.item"))
        .select(
            "basket",
            "blocks",
            concat("prefix", array("end.item")).alias("prefix"),
            col("next.item").alias("item"),
            col("end.mask").bitwiseAND(col("next.mask")).alias("mask"),
        )
    )
