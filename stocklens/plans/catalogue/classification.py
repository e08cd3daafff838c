"""Product category prediction from the words in product names.

The model is naive Bayes, so it consists only of counts. Subtracting a product's own words from those
counts gives exactly the model trained without it. A single pass therefore yields leave-one-out
predictions for all products, and an incorrect label cannot leak into its own product's prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    first,
    inline,
    log,
    log1p,
    struct,
)

from stocklens.functions.text import tokenize_name
from stocklens.operators.joins import lookup_join, with_size_stats, salted_lookup_join
from stocklens.operators.measures import drop_nulls, union_by_name
from stocklens.operators.products import deduplicate_products
from stocklens.sources.extract import Source, open_extract
from stocklens.sources.workspace import materialize

# Weight of a word's catalogue-wide frequency when interpolated with its per-category frequency.
SMOOTHING = 0.1


def category_prediction(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each product's category from the other products, to fill in missing labels and find likely errors."""
    products = deduplicate_products(
        open_extract(spark, source)["product_master"],
        "product_category",
        "product_name",
    )
    products = materialize(products.toDF("product_code", "known_category", "name"))
    distinct_words = array_distinct(tokenize_name("name"))
    words = products.select(
        "product_code", "known_category", explode(distinct_words).alias("word")
    )
    by_category = drop_nulls(products, "known_category").groupBy(
        col("known_category").alias("category")
    )
    category_sizes = materialize(by_category.agg(count("*").alias("category_size")))

    self_count = col("known_category").eqNullSafe(col("category")).cast("int")
    word_count = col("uses") - self_count
    category_size = col("category_size") - self_count
    lift = (word_count / category_size) / (col("all_uses") / products.count())
    evidence = log1p(lift * (1 - SMOOTHING) / SMOOTHING)
    word_matches = salted_lookup_join(
        words, _count_words_by_category(category_sizes, words), "word", "inner"
    ).filter(word_count > 0)
    # Every product is scored against every category, so explode the priors within the product's partition.
    categories = category_sizes.agg(
        collect_list(struct("category", "category_size"))
    ).scalar()
    priors = (
        products.withColumn("categories", categories)
        .select("*", inline("categories"))
        .filter(category_size > 0)
    )
    scores = (
        union_by_name(
            word_matches.select("product_code", "category", evidence.alias("evidence")),
            priors.select(
                "product_code", "category", log(category_size).alias("evidence")
            ),
        ).groupBy("product_code", "category")
        # Decimal sums are order-independent, which keeps tie-breaking deterministic.
        .agg(F.sum(col("evidence").cast("decimal(16,10)")).alias("score"))
    )

    rank_window = Window.partitionBy("product_code").orderBy(desc("score"), "category")
    odds = exp(col("score") - first("score").over(rank_window))
    predictions = (
        scores.withColumns(
            {"predicted_category": first("category").over(rank_window), "odds": odds}
        )
        .groupBy("product_code", "predicted_category")
        .agg((1 / F.sum("odds")).alias("confidence"))
    )
    return products.drop("name").join(predictions, "product_code", "left")


def _count_words_by_category(category_sizes: DataFrame, words: DataFrame) -> DataFrame:
    """Count each word per `category` (`uses`) and overall (`all_uses`), and join the `category_size`."""
    category = col("known_category").alias("category")
    counts = words.groupBy("word", category).agg(count("*").alias("uses"))
    counts = counts.withColumn(
        "all_uses", F.sum("uses").over(Window.partitionBy("word"))
    )
    return with_size_stats(
        lookup_join(drop_nulls(counts, "category"), category_sizes, "category")
    )
