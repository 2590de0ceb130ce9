"""Input and report schemas. Monetary values in the inputs are in micros."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PRODUCT_SCHEMA = _struct(
    productSku=_TEXT, isClick=BooleanType(), productQuantity=_LONG, productPrice=_DOUBLE
)

HIT_SCHEMA = _struct(
    hitNumber=_LONG,
    page=_struct(pagePath=_TEXT, hostname=_TEXT),
    ecommerceAction=_struct(action_type=_TEXT),
    eventInfo=_struct(eventCategory=_TEXT, eventAction=_TEXT, eventLabel=_TEXT),
    product=ArrayType(PRODUCT_SCHEMA),
)

# Spark cannot prune nested fields accessed through a lambda, so each job declares the hit fields
# it needs and the reader skips the other Parquet columns.
SEARCH_FIELDS = frozenset({"hitNumber", "hostname", "eventCategory", "eventLabel"})
CLICK_FIELDS = SEARCH_FIELDS | {"pagePath", "productSku", "isClick"}
PURCHASE_FIELDS = frozenset(
    {
        "hitNumber",
        "hostname",
        "action_type",
        "productSku",
        "productQuantity",
        "productPrice",
    }
)
REPORT_FIELDS = CLICK_FIELDS | PURCHASE_FIELDS
ALL_FIELDS = REPORT_FIELDS | {"eventAction"}


def _prune_type(
    name: str, data_type: DataType, leaf_fields: Collection[str]
) -> DataType | None:
    if isinstance(data_type, ArrayType):
        element_type = _prune_type(name, data_type.elementType, leaf_fields)
        return ArrayType(element_type) if element_type else None
    if isinstance(data_type, StructType):
        fields = {
            field.name: _prune_type(field.name, field.dataType, leaf_fields)
            for field in data_type
        }
        return (
            _struct(
                **{
                    name: pruned_type
                    for name, pruned_type in fields.items()
                    if pruned_type
                }
            )
            or None
        )
    return data_type if name in leaf_fields else None


def session_schema(hit_fields: Collection[str] = ALL_FIELDS) -> StructType:
    """Return the nested session schema, with hits pruned to the given leaf fields."""
    if not hit_fields or not ALL_FIELDS.issuperset(hit_fields):
        raise ValueError(f"hit_fields must be some of {sorted(ALL_FIELDS)}")
    return _struct(
        fullvisitorid=_TEXT,
        visitid=_LONG,
        date=_TEXT,
        totals=_struct(totalTransactionRevenue=_DOUBLE),
        geonetwork=_struct(networkLocation=_TEXT),
        hits=_prune_type("hits", ArrayType(HIT_SCHEMA), hit_fields),
    )


def shard_schema(hit_fields: Collection[str] = ALL_FIELDS) -> StructType:
    """Return the export schema: the session fields plus the shard name and landing timestamp."""
    return session_schema(hit_fields).add("table_suffix", _TEXT).add("landed_at", _TIME)


# Identifies a visit on a given day. Exports contain duplicates, so this is not a unique key.
VISIT_KEY = ("fullvisitorid", "visitid", "date")

FEED_HIT_SCHEMA = _struct(
    hit_id=_LONG,
    fullvisitorid=_TEXT,
    visitid=_LONG,
    hitnumber=_LONG,
    hit_time=_TIME,
    received_at=_TIME,
    networklocation=_TEXT,
    hostname=_TEXT,
    pagepath=_TEXT,
    action_type=_TEXT,
    eventcategory=_TEXT,
    eventaction=_TEXT,
    eventlabel=_TEXT,
    product=ArrayType(PRODUCT_SCHEMA),
)


def feed_columns(*names: str) -> str:
    """Return a DDL schema string for the hit ID, timestamps and the given feed columns."""
    return StructType(
        [
            FEED_HIT_SCHEMA[name]
            for name in ("hit_id", "hit_time", "received_at", *names)
        ]
    ).toDDL()


REPORT_SCHEMA = _struct(
    date=_TEXT,
    user_revenue=_DOUBLE,
    results=_struct(
        search_data=ArrayType(
            _struct(
                search=_TEXT,
                freq=_LONG,
                clicks=_LONG,
                net_revenue=_DOUBLE,
                bounce=_LONG,
            )
        ),
        search_flg=_LONG,
        net_search_flg=_LONG,
        search_rvn=_DOUBLE,
        net_search_rvn=_DOUBLE,
        u_conversion=_LONG,
        u_search_conversion=_LONG,
        net_clicks=_LONG,
    ),
)
