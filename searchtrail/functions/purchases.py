"""Column expressions that extract a session's purchases from its `hits` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchtrail.config import Tracking
from searchtrail.functions.arrays import map_groups, total
from searchtrail.functions.hits import has_action
from searchtrail.functions.reuse import built_once

# A variant SKU is its parent SKU plus a size suffix, and has one or three hyphens in total.
VARIANT_PATTERN = r"(?d)(.*)-[0-9A-Z]+"
VARIANT_HYPHENS = (1, 3)


def parent_sku(sku: Column) -> Column:
    """Return the parent SKU: `k7-38` becomes `k7`, while `B-D-7` is already a parent.

    Returns null if the hyphen count indicates a variant but the size is invalid, as in `k7-xs`.
    """
    is_variant = F.regexp_count(sku, F.lit("-")).isin(*VARIANT_HYPHENS)
    parent = F.get(F.regexp_extract_all(sku, F.lit(VARIANT_PATTERN), 1), 0)
    return F.when(is_variant, parent).otherwise(sku)


@built_once
def bought_lines(tracking: Tracking) -> Column:
    """Return `(sku, micros, hit_number, product_sku, quantity)` for each purchase line item."""

    def extract_line_items(hit: Column) -> Column:
        return F.transform(
            hit.product,
            lambda product: F.struct(
                parent_sku(product.productSku).alias("sku"),
                (product.productQuantity * product.productPrice).alias("micros"),
                hit.hitNumber.alias("hit_number"),
                product.productSku.alias("product_sku"),
                product.productQuantity.alias("quantity"),
            ),
        )

    purchase_hits = F.filter(
        "hits",
        lambda hit: has_action(hit, tracking.purchase_action) & hit.product.isNotNull(),
    )
    return F.flatten(F.transform(purchase_hits, extract_line_items))


@built_once
def bought_products(tracking: Tracking) -> Column:
    """Return `(sku, micros)` per purchased parent SKU; lines without one are grouped under null."""
    return map_groups(
        bought_lines(tracking),
        "sku",
        lambda lines: F.struct(
            lines[0].sku.alias("sku"), total(lines.micros).alias("micros")
        ),
    )


@built_once
def spending(tracking: Tracking) -> Column:
    """Return a map from each purchased parent SKU to its revenue in micros, which may be null."""
    valid_products = F.filter(
        bought_products(tracking), lambda product: product.sku.isNotNull()
    )
    return F.map_from_entries(valid_products)
