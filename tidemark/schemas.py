"""Fixed schemas of the panel, the symbol dimension and the intermediate feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# Panel columns in their published order.
PANEL_COLUMNS = [
    "timestamp", "open", "high", "low", "close", "volume", "data_quality",
    "funding_rate", "mark_price", "open_interest", "symbol", "is_active",
    "dollar_volume", "next_funding_rate", "ret_1h", "fwd_ret_1h",
]

PANEL_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("data_quality", T.StringType()),
    T.StructField("funding_rate", T.DoubleType()),
    T.StructField("mark_price", T.DoubleType()),
    T.StructField("open_interest", T.DoubleType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("dollar_volume", T.DoubleType()),
    T.StructField("next_funding_rate", T.DoubleType()),
    T.StructField("ret_1h", T.DoubleType()),
    T.StructField("fwd_ret_1h", T.DoubleType()),
])

SPEC_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("margin_asset", T.StringType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("listing_time", T.TimestampType()),
    T.StructField("delivery_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("lot_size", T.DoubleType()),
    T.StructField("min_qty", T.DoubleType()),
    T.StructField("min_notional", T.DoubleType()),
])

DIMENSION_SCHEMA = T.StructType(SPEC_SCHEMA.fields + [
    T.StructField("first_trade_time", T.TimestampType()),
    T.StructField("last_trade_time", T.TimestampType()),
    T.StructField("first_funding_time", T.TimestampType()),
])

DIMENSION_COLUMNS = [f.name for f in DIMENSION_SCHEMA.fields]
SPEC_COLUMNS = [f.name for f in SPEC_SCHEMA.fields]

# Raw archive store: one row per stored file.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Stored responses of the contract-spec endpoint.
EXCHANGE_INFO_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Lines of the instrument list file.
UNIVERSE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

# JSON layout of a contract-spec response; only the keys the dimension needs.
# Every leaf is read as text (JSON numbers included) and typed afterwards, so
# one odd value cannot void a whole response.
_FILTER = T.StructType([
    T.StructField("filterType", T.StringType()),
    T.StructField("tickSize", T.StringType()),
    T.StructField("stepSize", T.StringType()),
    T.StructField("minQty", T.StringType()),
    T.StructField("notional", T.StringType()),
])
_SPEC_ENTRY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("baseAsset", T.StringType()),
    T.StructField("quoteAsset", T.StringType()),
    T.StructField("marginAsset", T.StringType()),
    T.StructField("contractType", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("onboardDate", T.StringType()),
    T.StructField("deliveryDate", T.StringType()),
    T.StructField("filters", T.ArrayType(_FILTER)),
])
SPEC_BODY_SCHEMA = T.StructType([T.StructField("symbols", T.ArrayType(_SPEC_ENTRY))])

# One row per archive file after decompression.
ARCHIVE_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])
