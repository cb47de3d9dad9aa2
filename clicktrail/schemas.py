"""Column layouts shared by every stage.

The extract stage turns exported event records into the *flat* table, the transform stage turns
flat events into *features*, and the load stage writes the *export* columns per customer.
Every column is selected by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Flat column <- landed raw_events column, for the columns that are copied as they are.
RAW_TO_FLAT = {
    "id_binary": "_id_binary",
    "id_type": "_id_type",
    "customer_binary": "CustomerId_binary",
    "customer_type": "CustomerId_type",
    "user_binary": "UserId_binary",
    "user_type": "UserId_type",
    "item_binary": "ItemId_binary",
    "item_type": "ItemId_type",
    "type_name": "Type_Name",
    "type_value": "Type_Value",
    "url": "Url",
    "url_raw": "UrlRaw",
    "is_referral": "IsReferral",
    "ip": "IP",
    "is_processed_ip": "IsProcessedIp",
    "device_family": "Agent_Device_Family",
    "device_is_spider": "Agent_Device_IsSpider",
    "os_family": "Agent_OS_Family",
    "browser_family": "Agent_Browser_Family",
    "browser_major": "Agent_Browser_Major",
    "browser_minor": "Agent_Browser_Minor",
    "browser_patch": "Agent_Browser_Patch",
    "is_direct": "IsDirect",
    "referrer": "Referrer",
}

# Raw text columns holding exported dates, and the flat instant each becomes.
RAW_DATE_COLUMNS = {"create_date": "CreateDate_date", "last_click_date": "LastClickDate_date"}

FLAT_SCHEMA = T.StructType(
    [
        T.StructField("id_binary", T.StringType()),
        T.StructField("id_type", T.StringType()),
        T.StructField("customer_binary", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("user_binary", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("item_binary", T.StringType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("type_value", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("url_raw", T.StringType()),
        T.StructField("is_referral", T.BooleanType()),
        T.StructField("create_date", T.TimestampNTZType()),
        T.StructField("ip", T.StringType()),
        T.StructField("is_processed_ip", T.BooleanType()),
        T.StructField("last_click_date", T.TimestampNTZType()),
        T.StructField("device_family", T.StringType()),
        T.StructField("device_is_spider", T.BooleanType()),
        T.StructField("os_family", T.StringType()),
        T.StructField("browser_family", T.StringType()),
        T.StructField("browser_major", T.StringType()),
        T.StructField("browser_minor", T.StringType()),
        T.StructField("browser_patch", T.StringType()),
        T.StructField("is_direct", T.BooleanType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("batch_date", T.DateType()),
    ]
)
FLAT_COLUMNS = [f.name for f in FLAT_SCHEMA.fields]
# Ingested JSON lines keep their file and line number in front of the flat columns.
INGEST_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *FLAT_SCHEMA.fields]
)
INGEST_COLUMNS = INGEST_SCHEMA.fieldNames()

# The landed raw_events layout: nested export fields flattened with '_', '$' dropped.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("_id_binary", T.StringType()),
        T.StructField("_id_type", T.StringType()),
        T.StructField("CustomerId_binary", T.StringType()),
        T.StructField("CustomerId_type", T.StringType()),
        T.StructField("UserId_binary", T.StringType()),
        T.StructField("UserId_type", T.StringType()),
        T.StructField("ItemId_binary", T.StringType()),
        T.StructField("ItemId_type", T.StringType()),
        T.StructField("Type_Name", T.StringType()),
        T.StructField("Type_Value", T.LongType()),
        T.StructField("Url", T.StringType()),
        T.StructField("UrlRaw", T.StringType()),
        T.StructField("IsReferral", T.BooleanType()),
        T.StructField("CreateDate_date", T.StringType()),
        T.StructField("IP", T.StringType()),
        T.StructField("IsProcessedIp", T.BooleanType()),
        T.StructField("LastClickDate_date", T.StringType()),
        T.StructField("Parameters", T.StringType()),
        T.StructField("Agent_Device_Family", T.StringType()),
        T.StructField("Agent_Device_IsSpider", T.BooleanType()),
        T.StructField("Agent_OS_Family", T.StringType()),
        T.StructField("Agent_Browser_Family", T.StringType()),
        T.StructField("Agent_Browser_Major", T.StringType()),
        T.StructField("Agent_Browser_Minor", T.StringType()),
        T.StructField("Agent_Browser_Patch", T.StringType()),
        T.StructField("IsDirect", T.BooleanType()),
        T.StructField("Referrer", T.StringType()),
    ]
)
RAW_EVENT_COLUMNS = [f.name for f in RAW_EVENT_SCHEMA.fields]

# Landed records as stored: with the batch day and file they came in.
LANDED_EVENT_SCHEMA = T.StructType(
    [
        *RAW_EVENT_SCHEMA.fields,
        T.StructField("batch_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
    ]
)


FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("customer_binary", T.StringType()),
        T.StructField("user_binary", T.StringType()),
        T.StructField("device", T.DoubleType()),
        T.StructField("os", T.DoubleType()),
        T.StructField("browser", T.DoubleType()),
        T.StructField("referral_label", T.DoubleType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("page_views_hour", T.LongType()),
        T.StructField("product_views_hour", T.LongType()),
        T.StructField("cart_views_hour", T.LongType()),
        T.StructField("purchase_views_hour", T.LongType()),
        T.StructField("page_views_journey", T.LongType()),
        T.StructField("product_views_journey", T.LongType()),
        T.StructField("cart_views_journey", T.LongType()),
        T.StructField("purchase_views_journey", T.LongType()),
        T.StructField("firstviewtypeloghour", T.LongType()),
    ]
)
FEATURE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]

# The customer export drops the visitor id; everything else keeps the feature order.
EXPORT_COLUMNS = [c for c in FEATURE_COLUMNS if c != "user_binary"]
# Export order inside one customer: weekday and hour first, then the other exported columns.
EXPORT_ORDER = ["weekday", "hour"] + [
    c for c in EXPORT_COLUMNS if c not in ("customer_binary", "weekday", "hour")
]

# Category label columns, in vocabulary order, and the flat column each comes from.
LABEL_COLUMNS = ["device", "os", "browser", "referral_label"]
MISSING_LABEL = "0"

# Funnel steps and the event type code of each: 2 = product, 4 = cart, 5 = purchase.
DEFAULT_FUNNEL = {"product": 2, "cart": 4, "purchase": 5}

# Every event type code other than 0 ("code sent without a type").
EVENT_TYPE_CODES = list(range(1, 10))
