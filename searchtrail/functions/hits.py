"""Column expressions for classifying nested hits and extracting their fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchtrail.config import Tracking
from searchtrail.functions.arrays import any_where


def is_search(hit: Column, tracking: Tracking) -> Column:
    """Check whether the hit is a search event by its category, ignoring the action and URL."""
    return hit.eventInfo.eventCategory.eqNullSafe(tracking.search_category)


def search_label(hit: Column, tracking: Tracking) -> Column:
    """Return the search phrase if the hit is a search event, otherwise null."""
    return F.when(is_search(hit, tracking), hit.eventInfo.eventLabel)


def has_action(hit: Column, action: str) -> Column:
    """Check whether the hit has the given e-commerce action code. Never returns null."""
    return hit.ecommerceAction.action_type.eqNullSafe(action)


def has_click(products: Column) -> Column:
    """Check whether any product in a hit was clicked. Never returns null."""
    return any_where(products, lambda product: product.isClick)


def shows_products(products: Column) -> Column:
    """Check whether a hit lists any product with a SKU; zero-result pages send a blank entry."""
    return any_where(products, lambda product: product.productSku != "")


def all_clicked_skus(hits: Column) -> Column:
    """Return the SKUs of all clicked products in `hits`, regardless of list position."""
    products = F.flatten(F.array_compact(hits.product))
    return F.filter(products, lambda product: product.isClick).productSku


def credited_sku(products: Column) -> Column:
    """Return the SKU the report attributes a click to: the first listed, whichever was clicked.

    Trackers normally send only the clicked product. Returns null if nothing was clicked.
    """
    return F.when(has_click(products), F.get(products, 0).productSku)
