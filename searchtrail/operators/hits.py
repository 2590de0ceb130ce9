"""Transformations that flatten nested hits into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchtrail.config import DEFAULT_TRACKING, Tracking
from searchtrail.functions.hits import search_label
from searchtrail.schemas import PRODUCT_SCHEMA

FLAT_NAMES = {
    "hitNumber": "hit_number",
    "page.pagePath": "page_path",
    "page.hostname": "hostname",
    "ecommerceAction.action_type": "action_type",
    "eventInfo.eventCategory": "event_category",
    "eventInfo.eventAction": "event_action",
    "eventInfo.eventLabel": "event_label",
    "product": "products",
}


def _leaf_paths(schema: StructType) -> set[str]:
    paths = set()
    for field in schema:
        if isinstance(field.dataType, StructType):
            paths |= {
                f"{field.name.lower()}.{path}" for path in _leaf_paths(field.dataType)
            }
        else:
            paths.add(field.name.lower())
    return paths


def flatten_hits(rows: DataFrame) -> DataFrame:
    """Explode `hits`, adding a top-level column for each `FLAT_NAMES` field in its schema."""
    hit_paths = _leaf_paths(rows.schema["hits"].dataType.elementType)
    flat_cols = {
        name: F.col(f"hit.{path}")
        for path, name in FLAT_NAMES.items()
        if path.lower() in hit_paths
    }
    return (
        rows.withColumn("hit", F.explode("hits"))
        .withColumns(flat_cols)
        .drop("hits", "hit")
    )


def project_products(hits: DataFrame) -> DataFrame:
    """Project `products` to SKU, click flag, quantity and price; a null array becomes empty."""
    projected_fields = {name.lower() for name in PRODUCT_SCHEMA.names}
    input_fields = hits.schema["products"].dataType.elementType.names
    products = F.col("products")
    if extra_fields := [
        name for name in input_fields if name.lower() not in projected_fields
    ]:
        products = F.transform(
            products, lambda product: product.dropFields(*extra_fields)
        )
    return hits.withColumn("products", F.coalesce(products, F.array()))


def tag_searches(hits: DataFrame, tracking: Tracking = DEFAULT_TRACKING) -> DataFrame:
    """Add `search_label`: the query text for search events, null for all other hits."""
    is_search = F.col("event_category") == tracking.search_category
    return hits.withColumn("search_label", F.when(is_search, F.col("event_label")))


def count_labels(
    sessions: DataFrame, tracking: Tracking = DEFAULT_TRACKING
) -> DataFrame:
    """Return one row per distinct search `label`, with its number of `searches`."""
    labels = F.array_compact(
        F.transform("hits", lambda hit: search_label(hit, tracking))
    )
    return (
        sessions.select(F.explode(labels).alias("label"))
        .groupBy("label")
        .agg(F.count("*").alias("searches"))
    )


def count_skus(sessions: DataFrame) -> DataFrame:
    """Return one row per distinct `product_sku` shown, clicked or bought, with its `line_count`."""
    return (
        sessions.select(F.explode("hits.product").alias("products"))
        .select(F.explode("products.productSku").alias("product_sku"))
        .filter(F.col("product_sku").isNotNull())
        .groupBy("product_sku")
        .agg(F.count("*").alias("line_count"))
    )
