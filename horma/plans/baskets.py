"""Market basket analysis. A basket is the set of models in one sale, excluding returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, explode, get, lit, size, transform

from horma.operators.itemsets import frequent_itemsets
from horma.plans import facts
from horma.runtime import settle
from horma.sources.retail import Source, open_tables


def models_bought_together(
    spark: SparkSession, source: Source, *, min_baskets: int = 5
) -> DataFrame:
    """Return model pairs in at least `min_baskets` baskets, with lift and confidence each way."""
    itemsets = frequent_itemsets(
        _basket_members(spark, source), min_baskets, max_size=2
    )
    itemsets = itemsets.withColumns(
        {"model_a": get("items", 0), "model_b": get("items", 1)}
    )
    item_counts = itemsets.where(col("model_b").isNull()).select("model_a", "baskets")
    pair_count = col("baskets")
    return (
        itemsets.where(col("model_b").isNotNull())
        .join(item_counts.toDF("model_a", "with_a"), "model_a")
        .join(item_counts.toDF("model_b", "with_b"), "model_b")
        .select(
            "model_a",
            "model_b",
            "baskets",
            (pair_count / col("with_a")).alias("confidence_a"),
            (pair_count / col("with_b")).alias("confidence_b"),
            (pair_count / col("with_a") * col("all_baskets") / col("with_b")).alias(
                "lift"
            ),
        )
    )


def frequent_model_sets(
    spark: SparkSession, source: Source, *, min_baskets: int = 20
) -> DataFrame:
    """Return frequent itemsets of two or more models; `maximal` ones have no frequent superset."""
    items = col("items")
    sets = frequent_itemsets(_basket_members(spark, source), min_baskets).where(
        size(items) > 1
    )
    subsets = transform(
        items, lambda item: F.filter(items, lambda other: other != item)
    )
    non_maximal = sets.select(
        explode(subsets).alias("items"), lit(True).alias("contained")
    )
    return sets.join(non_maximal.distinct(), "items", "left").select(
        array_join(items.cast("array<string>"), ",").alias("model_ids"),
        size(items).alias("set_size"),
        "baskets",
        col("contained").isNull().alias("maximal"),
    )


def _basket_members(spark: SparkSession, source: Source) -> DataFrame:
    db = open_tables(spark, source)
    lines = (
        db["receipt_lines"]
        .where(col("quantity") > 0)
        .join(facts.sku_models(db), "sku_id")
    )
    return settle(lines.select("sale_id", "model_id").toDF("basket", "item"))
