"""Recommend additional products for each search term based on clicks for related terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrail.functions.text import slug_words
from searchtrail.operators.joins import join_aggregate
from searchtrail.operators.ranking import top_per_group, with_running_totals
from searchtrail.workspace import materialize

# Topic assigned to every term to supply globally popular products. It cannot collide with a word.
_GLOBAL_TOPIC = "*"


def _assign_topics(click_counts: DataFrame) -> DataFrame:
    """Return one row per term and `topic`: its words, most clicked product and the global topic."""
    terms = click_counts.groupBy("search").agg(
        F.count("*").alias("known"),
        F.min(F.struct(-F.col("clicks"), "sku")).sku.alias("favourite"),
    )
    extra_topics = F.array(F.concat(F.lit("sku:"), "favourite"), F.lit(_GLOBAL_TOPIC))
    topic = F.explode(F.concat(slug_words(F.col("search")), extra_topics)).alias(
        "topic"
    )
    return terms.select("search", "known", topic)


def _rank_products(click_counts: DataFrame, topics: DataFrame) -> DataFrame:
    """Rank each topic's products by mean log clicks across its terms, with the rank in `place`."""
    topic_sizes = topics.groupBy("topic").agg(F.count("*").alias("terms"))
    # Sum as decimals so that equal scores tie regardless of row order.
    log_clicks = (
        F.sum(F.log1p("clicks").cast("decimal(12,9)")).cast("double").alias("interest")
    )
    products = (
        click_counts.join(topics, "search").groupBy("topic", "sku").agg(log_clicks)
    )
    scores = join_aggregate(products, topic_sizes, ["topic"]).select(
        "topic", "sku", (F.col("interest") / (F.col("terms") + 1)).alias("score")
    )
    return with_running_totals(
        scores, [F.desc("score"), "sku"], ["topic"], place=F.lit(1)
    )


def term_product_recommendations(records: DataFrame, count: int = 10) -> DataFrame:
    """For each term with clicks, return the top `count` products not yet clicked for that term.

    A product's score is its maximum across the term's topics. Only each topic's top `count + known`
    products can therefore qualify, where `known` is the number already clicked for the term.
    Pruning to these candidates is exact and avoids a cross join with the full catalogue.
    """
    click_counts = materialize(
        records.select("search", F.explode("clicked_skus").alias("sku"))
        .filter((F.col("search") != "") & (F.col("sku") != ""))
        .groupBy("search", "sku")
        .agg(F.count("*").alias("clicks"))
    )
    topics = materialize(_assign_topics(click_counts))
    candidates = (
        topics.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.col("known") + count))
        )
        .join(_rank_products(click_counts, topics), ["topic", "place"])
        .groupBy("search", "sku")
        .agg(F.max("score").alias("score"))
        .join(click_counts, ["search", "sku"], "left_anti")
    )
    top_products = top_per_group(
        candidates, ["search"], [F.desc("score"), "sku"], count, "suggestion_rank"
    )
    return top_products.select("search", "suggestion_rank", "sku", "score")
