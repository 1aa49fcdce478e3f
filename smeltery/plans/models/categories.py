"""Predict a product's category from the words in its name.

Each word casts a weighted vote for every category it appears in, based on its share of occurrences there. Shares are
squared so that one discriminative word ('kettle') outweighs several that are common to all categories ('deluxe'), and
smoothed so that rare words, such as a brand seen only once, carry little weight.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    upper,
)

from smeltery.operators.dedup import keep_first
from smeltery.operators.skew import skew_aware_join, salted_join, with_group_totals
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.layer import Silver
from smeltery.plans.silver.markers import TRANSACTION_PLACEHOLDERS
from smeltery.storage.scratch import materialize

# Smoothing pseudocount, added to each word's total count but not to any category.
DAMPING = 2
# Votes are scaled to integers by this factor so that sums do not depend on the order of addition. As a result,
# a word can have a nonzero vote for at most 100 categories.
VOTE_SCALE = 10_000


def train_word_weights(products: DataFrame) -> DataFrame:
    """Compute the weight (`vote`) of each `word` for each `category`."""
    word_counts = (
        products.select("category", _explode_words("product_name"))
        .groupBy("word", "category")
        .count()
    )
    counts_with_totals = with_group_totals(
        word_counts, ["word"], {"total": (F.sum, col("count"))}, spread_by=["category"]
    )
    share = col("count") / (col("total") + DAMPING)
    return counts_with_totals.select(
        "word", "category", floor(share * share * VOTE_SCALE).alias("vote")
    ).filter("vote > 0")


def predict_categories(descriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Add `predicted_category` to distinct `description`s, using the most frequent category if no word is known."""
    labeled_products = products.filter(
        "product_name IS NOT NULL AND category IS NOT NULL"
    )
    words = descriptions.select("description", _explode_words("description"))
    weighted_words = skew_aware_join(
        words,
        train_word_weights(labeled_products),
        "word",
        "inner",
        spread_by=["description"],
    )
    category_scores = weighted_words.groupBy("description", "category").agg(
        F.sum("vote").alias("votes")
    )
    predictions = keep_first(
        category_scores, ["description"], [desc("votes"), asc("category")]
    )
    fallback_category = (
        labeled_products.groupBy("category")
        .count()
        .agg(min_by("category", struct(-col("count"), "category")))
    )
    return descriptions.join(predictions, "description", "left").select(
        *descriptions.columns,
        coalesce("category", fallback_category.scalar()).alias("predicted_category"),
    )


def find_uncategorized_descriptions(silver: Silver) -> DataFrame:
    """Return the descriptions of sales whose product has no category in the catalog, with `n_transactions`."""
    categorized_skus = (
        silver.table("products").filter("category IS NOT NULL").select("sku").distinct()
    )
    sales_with_description = silver.table("transactions").filter(
        col("description") != TRANSACTION_PLACEHOLDERS["description"]
    )
    splits = silver.hot_keys(["sku"])["sku"]
    return (
        salted_join(
            sales_with_description,
            categorized_skus,
            key="sku",
            how="left_anti",
            splits=splits,
            spread_by=["transaction_id"],
        )
        .groupBy("description")
        .agg(count("*").alias("n_transactions"))
    )


def predict_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Train on product names and predict a category for sales whose product has none in the catalog."""
    silver = get_current_silver(spark, folder)
    return predict_categories(
        materialize(find_uncategorized_descriptions(silver)), silver.table("products")
    )


def _explode_words(column: str) -> Column:
    # Uppercasing also normalizes equivalent spellings such as the German sharp s (U+00DF) and 'SS'.
    words = regexp_extract_all(upper(lower(column)), lit(r"[\p{L}\p{N}]+"), 0)
    return explode(array_distinct(words)).alias("word")
