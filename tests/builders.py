"""Builders for test sessions and feed hits. All visitors, search terms and orders are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchtrail.config import TrafficRules
from searchtrail.schemas import FEED_HIT_SCHEMA, shard_schema

HOST = "www.shop.example"
RULES = TrafficRules(hostname=r"shop\.example", network="office|datacenter")
SESSION_SCHEMA = shard_schema()
MIDNIGHT = datetime(2024, 3, 10)

_AUTO_INCREMENT = object()


def micros(amount):
    return None if amount is None else amount * 1e6


def product(sku, clicked=False, quantity=0, price=0):
    return {
        "productSku": sku,
        "isClick": clicked,
        "productQuantity": quantity,
        "productPrice": micros(price),
    }


def hit(
    path="/",
    products=None,
    *,
    number=_AUTO_INCREMENT,
    action="0",
    category=None,
    label=None,
    host=HOST,
):
    return {
        "hitNumber": number,
        "page": {"pagePath": path, "hostname": host},
        "ecommerceAction": {"action_type": action},
        "eventInfo": {
            "eventCategory": category,
            "eventAction": None,
            "eventLabel": label,
        },
        "product": products,
    }


def search(label, path="/", **options):
    return hit(path, category="search", label=label, **options)


def results_page_hit(query, *skus, **options):
    return hit(f"/?q={query}", [product(sku) for sku in skus], **options)


def click(query, sku, **options):
    return hit(f"/?q={query}", [product(sku, clicked=True)], **options)


def purchase_hit(sku, price, quantity=1, **options):
    return hit(
        "/paid", [product(sku, quantity=quantity, price=price)], action="6", **options
    )


def session(
    *hits,
    visitor="v",
    visit=1,
    date="20240301",
    total=None,
    network="home",
    **overrides,
):
    """Build a session record, numbering hits by position unless they have an explicit number."""
    numbered_hits = [
        {**h, "hitNumber": position} if h and h["hitNumber"] is _AUTO_INCREMENT else h
        for position, h in enumerate(hits, start=1)
    ]
    return {
        "fullvisitorid": visitor,
        "visitid": visit,
        "date": date,
        "totals": {"totalTransactionRevenue": micros(total)},
        "geonetwork": {"networkLocation": network},
        "hits": numbered_hits,
        "table_suffix": f"sessions_{date}",
        "landed_at": datetime(2024, 1, 1),
        **overrides,
    }


def search_session(*labels, **options):
    """Build a session containing only search hits."""
    return session(*map(search, labels), **options)


def feed_hit(
    hit_id, minute, nested_hit=None, *, visitor="v", visit=1, delay=0, network="home"
):
    """Flatten a nested hit into a feed record with event time `minute` minutes after `MIDNIGHT`."""
    nested_hit = nested_hit or hit()
    hit_time = MIDNIGHT + timedelta(minutes=minute)
    values = (
        *(
            hit_id,
            visitor,
            visit,
            (
                hit_id
                if nested_hit["hitNumber"] is _AUTO_INCREMENT
                else nested_hit["hitNumber"]
            ),
        ),
        *(hit_time, hit_time + timedelta(minutes=delay), network),
        *(nested_hit["page"]["hostname"], nested_hit["page"]["pagePath"]),
        *(
            *nested_hit["ecommerceAction"].values(),
            *nested_hit["eventInfo"].values(),
            nested_hit["product"],
        ),
    )
    return dict(zip(FEED_HIT_SCHEMA.names, values, strict=True))


def make_arrow_table(rows, schema: StructType = SESSION_SCHEMA) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows, schema: StructType | str = SESSION_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def write_file(path: Path, rows, schema: StructType = SESSION_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)
