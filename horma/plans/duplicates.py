"""Duplicate customer detection by shared contact details and fuzzy name matching."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    nullif,
    trim,
)

from horma.functions.text import fold, fold_letters
from horma.operators.components import connected_components
from horma.operators.similarity import find_similar_pairs
from horma.runtime import settle, settle_as_table
from horma.sources.retail import Source, open_tables

# Default values stored by the sign-up form when the phone or birth date is missing.
PLACEHOLDER_PHONE = "0000000000"
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def duplicate_customer_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customers that are transitively linked by a shared email or phone.

    Customers sharing a contact are linked to the lowest id in the group rather than pairwise.
    """
    shoppers = open_tables(spark, source)["shoppers"]
    contacts = (
        shoppers.withColumns(
            {"email": fold("email"), "phone": nullif("phone", lit(PLACEHOLDER_PHONE))}
        )
        .unpivot("customer_id", ["email", "phone"], "kind", "contact")
        .where(col("contact") != "")
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    matched_contacts = contacts.join(
        settle_as_table(shared_contacts), ["kind", "contact"]
    )
    edges = matched_contacts.select("customer_id", "first_id")
    non_root_members = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = settle(
        non_root_members.groupBy("cluster_id").agg(
            (count("*") + 1).alias("cluster_size")
        )
    )
    cluster_members = non_root_members.join(cluster_sizes, "cluster_id").unionByName(
        cluster_sizes.withColumn("customer_id", col("cluster_id"))
    )
    return shoppers.join(cluster_members, "customer_id", "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def fuzzy_customer_matching(
    spark: SparkSession, source: Source, *, max_edits: int = 2
) -> DataFrame:
    """Return customer pairs with the same birth date and names within edit distance `max_edits`.

    Name comparison ignores case, accents and surrounding whitespace.
    """
    name_parts = [
        nullif(trim(column), lit(""))
        for column in ("first_name", "surname1", "surname2")
    ]
    customers = settle(
        open_tables(spark, source)["shoppers"]
        .where(col("birth_date") != lit(PLACEHOLDER_BIRTH_DATE))
        .withColumn("name", concat_ws(" ", *name_parts))
        .select("customer_id", "birth_date", fold_letters("name"))
        .toDF("customer_id", "block", "text")
    ).where(col("text") != "")
    # Deduplicate names per birth date before matching, then join back to recover customer ids.
    name_counts = settle(customers.groupBy("block", "text").count())
    exact_matches = name_counts.where(col("count") > 1).select(
        "block", "text", "text", lit(0)
    )
    matches = find_similar_pairs(name_counts, max_edits).union(exact_matches)
    left_id = col("customer_id")
    right_id = col("other_id")
    return (
        matches.join(customers, ["block", "text"])
        .join(customers.toDF("other_id", "block", "other"), ["block", "other"])
        .where((col("distance") > 0) | (left_id < right_id))
        .select(
            least(left_id, right_id).alias("customer_id"),
            greatest(left_id, right_id).alias("other_id"),
            "distance",
        )
    )
