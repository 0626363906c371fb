"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# The bar table: one row per symbol per trading day (uniqueness is intended,
# not enforced).  Column order is the staged CSV field order.
BAR_COLUMNS = [
    "symbol",
    "date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
]

PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# Header line every staged CSV file starts with.
BAR_CSV_HEADER = "symbol,date,open_price,high_price,low_price,close_price,volume"

# Rows returned by vendor downloads, one row per (download, trading date).
VENDOR_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)

# One row per download request.
FETCH_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("auto_adjust", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

# Text of staged CSV files, one row per physical line.
STAGED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Dashboard requests, one row per submitted view.
VIEW_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

TABLE_SCHEMAS = {
    "stock_data": BAR_SCHEMA,
    "vendor_frames": VENDOR_SCHEMA,
    "fetch_requests": FETCH_SCHEMA,
    "staged_lines": STAGED_LINE_SCHEMA,
    "view_requests": VIEW_REQUEST_SCHEMA,
}

# The latest-bars table: one row per (symbol, date) with the winning download
# and its time, so later merges can compare deliveries.
LATEST_BAR_SCHEMA = T.StructType(
    BAR_SCHEMA.fields
    + [T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
)
