"""Vendor downloads: normalising raw frames, choosing downloads, merging revisions.

``vendor_frames`` holds the rows every download returned, keyed by the
download (``fetch_id``).  The same ticker is downloaded many times with
overlapping ranges, so one (ticker, date) comes back again and again, and its
prices change when a dividend or split falls between downloads or when a
download ran during the trading day.  Every operator here reduces those
repeats with grouped aggregates (``max_by`` / ``min_by`` over an ordering
struct), which combine on the map side, so a heavily downloaded ticker does
not concentrate rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.schema import VENDOR_SCHEMA


VENDOR_PRICES = ["open", "high", "low", "close"]
VENDOR_FIELDS = ["open", "high", "low", "close", "volume"]

# Bar column names of the vendor's price fields.
PRICE_RENAMES = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
}


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def flatten_columns(raw: DataFrame, ticker_col: str | None = None) -> DataFrame:
    """Keep the first level of a (field, ticker) header.

    A two-level column is a struct with one field named by the ticker, or a
    map keyed by ticker.  Each becomes a plain column under its outer name:
    a struct's single field, or the map's value for ``ticker_col`` (its only
    value when no ticker column is given).  Plain columns pass through.
    """
    out = []
    for field in raw.schema.fields:
        c = F.col(f"`{field.name}`")
        dt = field.dataType
        if isinstance(dt, T.StructType):
            if len(dt.fields) != 1:
                raise ValueError(f"column {field.name!r} has {len(dt.fields)} tickers; expected one")
            out.append(c.getField(dt.fields[0].name).alias(field.name))
        elif isinstance(dt, T.MapType):
            value = F.element_at(c, F.col(ticker_col)) if ticker_col else F.map_values(c)[0]
            out.append(value.alias(field.name))
        else:
            out.append(c)
    return raw.select(*out)


def normalize_column_name(name: str) -> str:
    """Lower-case, spaces to underscores, and ``_price`` after the four price names."""
    base = name.strip().lower().replace(" ", "_")
    return PRICE_RENAMES.get(base, base)


def normalize_bars(raw: DataFrame, symbol: str | None = None, symbol_col: str | None = None) -> DataFrame:
    """Rename a vendor frame to the bar columns, tag its symbol, keep the seven columns.

    The symbol is either a constant (one frame per ticker) or copied from
    ``symbol_col`` (many tickers in one frame).  Extra columns such as
    dividends and splits are dropped.
    """
    renamed = raw.toDF(*[normalize_column_name(c) for c in raw.columns])
    if symbol_col is not None:
        renamed = renamed.withColumn("symbol", F.col(normalize_column_name(symbol_col)))
    elif symbol is not None:
        renamed = renamed.withColumn("symbol", F.lit(symbol))
    return renamed.select(
        F.col("symbol").cast("string"),
        F.col("date").cast("date"),
        *[F.col(c).cast("double") for c in ("open_price", "high_price", "low_price", "close_price")],
        F.col("volume").cast("long"),
    )


def fetch_row_counts(vendor: DataFrame) -> DataFrame:
    """Rows returned per download."""
    return vendor.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("rows"))


def latest_nonempty_fetches(fetches: DataFrame, vendor: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """Per requested ticker, its latest download that returned rows.

    Latest means the largest ``fetched_at``, then the larger ``fetch_id``.
    Tickers whose downloads all came back empty or failed have no row.
    """
    requests = fetches if tickers is None else fetches.where(F.col("ticker").isin(list(tickers)))
    with_rows = requests.join(fetch_row_counts(vendor), "fetch_id").where(F.col("rows") > 0)
    return with_rows.groupBy("ticker").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
    )


def skipped_tickers(fetches: DataFrame, vendor: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """Requested tickers with no download that returned rows, with their statuses."""
    requests = fetches if tickers is None else fetches.where(F.col("ticker").isin(list(tickers)))
    chosen = latest_nonempty_fetches(fetches, vendor, tickers)
    return (
        requests.join(chosen.select("ticker"), "ticker", "left_anti")
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("fetches"), F.sort_array(F.collect_set("status")).alias("statuses"))
    )


def fetch_bars(
    fetches: DataFrame,
    vendor: DataFrame,
    tickers: Sequence[str] | None = None,
    start="2020-01-01",
    end="2024-12-31",
) -> DataFrame:
    """Normalised bars of each ticker's latest download, dated in ``[start, end)``.

    The symbol is the ticker exactly as requested; repeats inside the
    download are kept.  The chosen downloads (one per ticker) join the vendor
    rows on ``fetch_id``.
    """
    chosen = latest_nonempty_fetches(fetches, vendor, tickers).withColumnRenamed("ticker", "_requested")
    rows = vendor.where(
        (F.col("date") >= F.lit(str(start)).cast("date")) & (F.col("date") < F.lit(str(end)).cast("date"))
    ).join(chosen, "fetch_id")
    return normalize_bars(rows.drop("ticker"), symbol_col="_requested")


def bars_per_ticker(bars: DataFrame) -> DataFrame:
    """Download report: rows per symbol plus a total row with a null symbol."""
    per = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    total = bars.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(None).cast("string").alias("symbol"), "rows")
    return per.withColumn("scope", F.lit("ticker")).unionByName(total.withColumn("scope", F.lit("total")))


def has_price() -> Column:
    return F.greatest(*[F.col(c).isNotNull() for c in VENDOR_PRICES])


def latest_bars(vendor: DataFrame) -> DataFrame:
    """One bar per (ticker, date): the most recent delivery wins.

    The winner is the delivery with a price from the latest ``fetched_at``,
    then the larger ``fetch_id``; a delivery without any price only wins when
    no delivery of the key has one.  Choosing a maximum is associative and
    commutative, so merging downloads in any order or batches gives the same
    table.
    """
    return latest_bars_with_time(vendor).drop("fetched_at")


def keep_latest(bars: DataFrame) -> DataFrame:
    """Each key's winner among latest bars of several merges.

    Rows need their download time to be compared, so they carry ``fetched_at``
    next to the bar columns and ``fetch_id``.
    """
    has = F.greatest(*[F.col(c).isNotNull() for c in ("open_price", "high_price", "low_price", "close_price")])
    order = F.struct(has.alias("p"), F.col("fetched_at"), F.col("fetch_id"))
    cols = ["open_price", "high_price", "low_price", "close_price", "volume", "fetch_id", "fetched_at"]
    merged = bars.groupBy("symbol", "date").agg(F.max_by(F.struct(*cols), order).alias("_w"))
    return merged.select("symbol", "date", *[F.col(f"_w.{c}").alias(c) for c in cols])


def latest_bars_with_time(vendor: DataFrame) -> DataFrame:
    """``latest_bars`` plus the winner's ``fetched_at``, the form ``keep_latest`` takes."""
    order = F.struct(has_price().alias("p"), F.col("fetched_at"), F.col("fetch_id"))
    winner = F.max_by(F.struct(*[F.col(c) for c in VENDOR_FIELDS], "fetch_id", "fetched_at"), order)
    merged = vendor.groupBy("ticker", "date").agg(winner.alias("_w"))
    return merged.select(
        F.col("ticker").alias("symbol"),
        "date",
        *[F.col(f"_w.{v}").alias(PRICE_RENAMES[v]) for v in VENDOR_PRICES],
        F.col("_w.volume").alias("volume"),
        F.col("_w.fetch_id").alias("fetch_id"),
        F.col("_w.fetched_at").alias("fetched_at"),
    )


def first_deliveries(vendor: DataFrame) -> DataFrame:
    """Each (ticker, date) as its earliest download delivered it."""
    return first_deliveries_with_time(vendor).drop("fetched_at")


def first_deliveries_with_time(vendor: DataFrame) -> DataFrame:
    """``first_deliveries`` plus ``fetched_at``, so that results of several batches can be reduced again."""
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    first = F.min_by(F.struct("fetch_id", "fetched_at", *VENDOR_FIELDS), order)
    merged = vendor.groupBy("ticker", "date").agg(first.alias("_f"))
    return merged.select(
        F.col("_f.fetch_id").alias("fetch_id"),
        "ticker",
        "date",
        *[F.col(f"_f.{c}").alias(c) for c in VENDOR_FIELDS],
        F.col("_f.fetched_at").alias("fetched_at"),
    )


def detect_revisions(vendor: DataFrame) -> DataFrame:
    """Keys whose delivered close changed between downloads.

    Over rows with a close: the number of distinct closes, the first and last
    delivered close, the change in percent, and the number of downloads.
    """
    closes = vendor.where(F.col("close").isNotNull())
    agg = closes.groupBy("ticker", "date").agg(
        F.count_distinct("close").alias("versions"),
        F.min_by("close", F.struct("fetched_at", "fetch_id")).alias("first_close"),
        F.max_by("close", F.struct("fetched_at", "fetch_id")).alias("last_close"),
        F.count_distinct("fetch_id").alias("fetches"),
    )
    change = (F.try_divide(F.col("last_close"), F.col("first_close")) - F.lit(1.0)) * 100.0
    return agg.where(F.col("versions") >= 2).select(
        "ticker", "date", "versions", "first_close", "last_close", change.alias("change_pct"), "fetches"
    )


def partial_bar_corrections(vendor: DataFrame) -> DataFrame:
    """Bars first delivered during their own trading day and later corrected.

    A delivery is provisional when its date is the UTC date of its download.
    Reported: the earliest provisional close and volume, and the close and
    volume of the key's latest delivery, for keys delivered again later.
    """
    provisional = F.col("date") == utc_date(F.col("fetched_at"))
    order = F.struct("fetched_at", "fetch_id")
    agg = vendor.groupBy("ticker", "date").agg(
        F.min_by(F.struct("close", "volume", "fetched_at"), F.when(provisional, order)).alias("_p"),
        F.max_by(F.struct("close", "volume"), order).alias("_f"),
        F.max("fetched_at").alias("_last_at"),
    )
    return agg.where(F.col("_p").isNotNull() & (F.col("_last_at") > F.col("_p.fetched_at"))).select(
        "ticker",
        "date",
        F.col("_p.close").alias("provisional_close"),
        F.col("_p.volume").alias("provisional_volume"),
        F.col("_f.close").alias("final_close"),
        F.col("_f.volume").alias("final_volume"),
    )


def split_dividend_events(vendor: DataFrame) -> DataFrame:
    """Dividends and splits reported per ticker and date, with the downloads reporting each."""
    events = vendor.where((F.col("dividends") != 0) | (F.col("stock_splits") != 0))
    return events.groupBy("ticker", "date", "dividends", "stock_splits").agg(
        F.count_distinct("fetch_id").alias("fetches")
    ).select(
        "ticker",
        "date",
        F.col("dividends").alias("dividend"),
        F.col("stock_splits").alias("split_ratio"),
        "fetches",
    )


def download_counts(fetches: DataFrame, vendor: DataFrame) -> DataFrame:
    """Per requested ticker: downloads, empty and failed ones, rows, rows of the latest ok one."""
    counted = fetches.join(fetch_row_counts(vendor), "fetch_id", "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    )
    ok = F.col("status") == "ok"
    latest_ok = F.max_by(F.col("rows"), F.when(ok, F.struct("fetched_at", "fetch_id")))
    return counted.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status") == "empty", 1)).alias("empty"),
        F.count(F.when(F.col("status") == "error", 1)).alias("failed"),
        F.sum("rows").alias("rows"),
        F.coalesce(latest_ok, F.lit(0)).cast("long").alias("latest_rows"),
    )


def reconcile_vendor_table(vendor: DataFrame, bars: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Compare the latest downloaded close per (symbol, date) with the bar table.

    Only symbols on both sides are compared, over the overlap of their date
    spans.  Status is ``missing_in_table`` (vendor only), ``missing_in_vendor``
    (table only), ``ambiguous`` (several table rows for the key) or
    ``differs`` (closes differ by more than ``tolerance`` relative, or exactly
    one is null).  Matching keys produce no row.
    """
    v = latest_bars(vendor).select(
        "symbol", "date", F.col("close_price").alias("vendor_close"), F.lit(True).alias("_in_v")
    )
    t = (
        bars.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("close_price").alias("_close"))
    )
    v_span = v.groupBy("symbol").agg(F.min("date").alias("_vf"), F.max("date").alias("_vl"))
    t_span = t.groupBy("symbol").agg(F.min("date").alias("_tf"), F.max("date").alias("_tl"))
    overlap = v_span.join(t_span, "symbol").select(
        "symbol", F.greatest("_vf", "_tf").alias("_lo"), F.least("_vl", "_tl").alias("_hi")
    )
    both = (
        v.join(t, ["symbol", "date"], "full_outer")
        .join(overlap, "symbol")
        .where((F.col("date") >= F.col("_lo")) & (F.col("date") <= F.col("_hi")))
    )
    in_v = F.col("_in_v").isNotNull()
    in_t = F.col("_n").isNotNull()
    table_close = F.when(F.col("_n") == 1, F.col("_close"))
    vendor_close = F.col("vendor_close")
    far_apart = F.abs(table_close - vendor_close) > F.lit(tolerance) * F.greatest(
        F.abs(table_close), F.abs(vendor_close)
    )
    differs = (table_close.isNull() != vendor_close.isNull()) | F.coalesce(far_apart, F.lit(False))
    status = (
        F.when(in_v & ~in_t, F.lit("missing_in_table"))
        .when(in_t & ~in_v, F.lit("missing_in_vendor"))
        .when(F.col("_n") > 1, F.lit("ambiguous"))
        .when(differs, F.lit("differs"))
    )
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select("symbol", "date", "status", table_close.alias("table_close"), vendor_close.alias("vendor_close"))
    )


def ingest_raw_bars(
    spark: SparkSession,
    path: str,
    symbols: Sequence[str] | None = None,
    start="2020-01-01",
    end="2024-12-31",
) -> DataFrame:
    """Vendor rows landed under ``path`` for a ticker list, dated in ``[start, end)``.

    The end date is exclusive, as in the vendor's download requests; tickers
    with no landed rows simply contribute nothing.  The scan is typed with the
    vendor schema and the ticker and date filters reach it.
    """
    rows = spark.read.schema(VENDOR_SCHEMA).parquet(path)
    cond = (F.col("date") >= F.lit(str(start)).cast("date")) & (F.col("date") < F.lit(str(end)).cast("date"))
    if symbols is not None:
        cond = cond & F.col("ticker").isin(list(symbols))
    return rows.where(cond)


def combine_bars(*frames: DataFrame) -> DataFrame:
    """Stack per-ticker bar frames by column name, keeping repeated rows."""
    if not frames:
        raise ValueError("combine_bars needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
