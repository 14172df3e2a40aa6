"""Fixed schemas of the inputs and reports.  Nothing is inferred."""

from pyspark.sql import types as T

# The five fields of a purchase line, in the producer's order.
PURCHASE_FIELDS = ["product_name", "product_price", "purchase_timestamp", "product_category", "client_ip"]

RAW_PURCHASE = T.StructType([T.StructField(c, T.StringType()) for c in PURCHASE_FIELDS])

PRICE = T.DecimalType(12, 2)
MONEY = T.DecimalType(22, 2)

PARSED_PURCHASE = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", PRICE),
    T.StructField("purchase_timestamp", T.TimestampNTZType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

IP_BLOCKS = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("geoname_id", T.LongType()),
    T.StructField("registered_country_geoname_id", T.LongType()),
    T.StructField("represented_country_geoname_id", T.LongType()),
    T.StructField("is_anonymous_proxy", T.IntegerType()),
    T.StructField("is_satellite_provider", T.IntegerType()),
])

IP_BLOCKS_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in IP_BLOCKS.fields])

LOCATIONS = T.StructType([
    T.StructField("geoname_id", T.LongType()),
    T.StructField("locale_code", T.StringType()),
    T.StructField("continent_code", T.StringType()),
    T.StructField("continent_name", T.StringType()),
    T.StructField("country_iso_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("is_in_european_union", T.IntegerType()),
])

# One line of the ingest feed and when the agent received it.
FEED_LINE = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])
