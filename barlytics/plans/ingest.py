"""Ingest and storage jobs: downloads to staged CSV, staged CSV to the bar table.

These jobs write datasets (staged CSV, the bar table, quarantine tables,
reports) under the session's work folder and return what they wrote, read
back, so a caller sees exactly what a later job would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.operators import indicators, summaries
from barlytics.operators.adjustments import adjust_downloads
from barlytics.functions.series import in_series_order, round_half_away
from barlytics.plans.jobs import job_folder
from barlytics.schema import BAR_COLUMNS, BAR_SCHEMA, LATEST_BAR_SCHEMA
from barlytics.sources import batches, folders, staged, storage, vendor
from barlytics.sources.workspace import materialize
from barlytics.sources.tables import (
    read_bars,
    read_fetch_requests,
    read_staged_lines,
    read_vendor_frames,
)

LOADED_SCHEMA = T.StructType([T.StructField("drop_id", T.StringType())] + BAR_SCHEMA.fields)


# --- downloads ------------------------------------------------------------------


def fetch_and_stage(
    spark: SparkSession,
    tables_dir: str,
    tickers=None,
    start="2020-01-01",
    end="2024-12-31",
) -> DataFrame:
    """Whole download job: latest non-empty download per ticker, staged as CSV.

    Writes one headered CSV dataset per symbol, one combined dataset (none
    when there are no rows), a report of skipped tickers and a report of rows
    per ticker and in total.  Returns the staged per-symbol files read back.
    """
    fetches = read_fetch_requests(spark, tables_dir)
    frames = read_vendor_frames(spark, tables_dir)
    bars = vendor.fetch_bars(fetches, frames, tickers, start, end)
    folder = job_folder(spark, "fetch_and_stage", tables_dir)
    storage.write_symbol_csv(bars, f"{folder}/per_symbol")
    staged_bars = storage.read_bars_csv(spark, f"{folder}/per_symbol")
    storage.write_combined_csv(staged_bars, f"{folder}/all_stocks")
    storage.write_versioned(vendor.skipped_tickers(fetches, frames, tickers), f"{folder}/skipped")
    storage.write_versioned(vendor.bars_per_ticker(staged_bars), f"{folder}/rows_per_ticker")
    return staged_bars


def upsert_latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all downloads into the latest-bars table keyed by (symbol, date).

    A merge adds only the rows that the table does not hold yet and rewrites
    none; a key's latest row is picked when the table is read.
    """
    path = f"{job_folder(spark, 'upsert_latest_bars', tables_dir)}/latest"
    merge_into_latest(spark, path, vendor.latest_bars_with_time(read_vendor_frames(spark, tables_dir)))
    return read_latest(spark, path).select(*BAR_COLUMNS, "fetch_id")


def merge_into_latest(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Add latest-bar rows (with ``fetched_at``) to the table at ``path``."""
    held = batches.read_batches(spark, path, LATEST_BAR_SCHEMA)
    last = held.agg(F.max(batches.BATCH)).first()[0]
    new = updates.select(*LATEST_BAR_SCHEMA.names).subtract(held.drop(batches.BATCH))
    batches.write_batch(new, path, 0 if last is None else last + 1)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    return vendor.keep_latest(batches.read_batches(spark, path, LATEST_BAR_SCHEMA))


def resume_fetch_ingest(
    spark: SparkSession, tables_dir: str, batch_days: int = 31, stop_after_batches: int | None = None
) -> DataFrame:
    """Ingest successful downloads in fetch-time batches, resumable after a stop.

    Downloads not yet recorded as done are grouped into batches of
    ``batch_days`` days of ``fetched_at`` and processed in time order.  A
    batch's rows are written to a folder of their own (a rerun overwrites it),
    and only then are its download ids recorded; a restart takes up whatever is
    not recorded, also downloads that landed late in a finished period.
    ``stop_after_batches`` stops the run early, as an interruption would.
    """
    # Batch numbers depend on the batch length, so each length keeps its own
    # landing table and done records.
    folder = job_folder(spark, f"resume_fetch_ingest/{batch_days}d", tables_dir)
    landing, done = f"{folder}/landing", f"{folder}/done"
    fetches = read_fetch_requests(spark, tables_dir).where(F.col("status") == "ok")
    batch_no = F.floor(F.unix_date(vendor.utc_date(F.col("fetched_at"))) / F.lit(batch_days)).cast("long")
    fetches = fetches.select("fetch_id", batch_no.alias("batch"))
    recorded = spark.createDataFrame([], DONE_SCHEMA)
    if storage.path_exists(spark, done):
        recorded = spark.read.schema(DONE_SCHEMA).parquet(done)
    # One row per batch: bounded by the fetch-time span divided by batch_days.
    pieces = {r["batch"]: r["piece"] + 1 for r in recorded.groupBy("batch").agg(F.max("piece").alias("piece")).collect()}
    pending = materialize(fetches.join(recorded.select("fetch_id"), "fetch_id", "left_anti"), "pending_fetches")
    open_batches = [r["batch"] for r in pending.select("batch").distinct().orderBy("batch").collect()]
    frames = read_vendor_frames(spark, tables_dir)
    for b in open_batches[:stop_after_batches]:
        ids = pending.where(F.col("batch") == b).select("fetch_id")
        first, end = (F.timestamp_seconds(F.lit(n * batch_days * 86400)) for n in (b, b + 1))
        rows = frames.where((F.col("fetched_at") >= first) & (F.col("fetched_at") < end)).join(ids, "fetch_id").select(
            "fetch_id",
            F.col("ticker").alias("symbol"),
            "date",
            F.col("open").alias("open_price"),
            F.col("high").alias("high_price"),
            F.col("low").alias("low_price"),
            F.col("close").alias("close_price"),
            "volume",
        )
        part = f"batch={b}/piece={pieces.get(b, 0)}"
        rows.write.mode("overwrite").parquet(f"{landing}/{part}")
        ids.write.mode("overwrite").parquet(f"{done}/{part}")
    if not storage.path_exists(spark, landing):
        return spark.createDataFrame([], _landing_schema()).drop("batch", "piece")
    return spark.read.schema(_landing_schema()).parquet(landing).drop("batch", "piece")


DONE_SCHEMA = "fetch_id long, batch long, piece int"


def _landing_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("fetch_id", T.LongType())]
        + BAR_SCHEMA.fields
        + [T.StructField("batch", T.LongType()), T.StructField("piece", T.IntegerType())]
    )


def download_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested ticker: downloads, empty and failed ones, rows returned."""
    return vendor.download_counts(read_fetch_requests(spark, tables_dir), read_vendor_frames(spark, tables_dir))


def adjust_raw_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful download's bars at prices adjusted for its splits and dividends."""
    return adjust_downloads(read_fetch_requests(spark, tables_dir), read_vendor_frames(spark, tables_dir))


def detect_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose delivered close changed between downloads."""
    return vendor.detect_revisions(read_vendor_frames(spark, tables_dir))


def partial_bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars first delivered during their trading day and corrected later."""
    return vendor.partial_bar_corrections(read_vendor_frames(spark, tables_dir))


def split_dividend_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividends and splits per ticker and date, with the downloads reporting each."""
    return vendor.split_dividend_events(read_vendor_frames(spark, tables_dir))


def reconcile_vendor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or differing bars between the latest downloads and the bar table."""
    return vendor.reconcile_vendor_table(read_vendor_frames(spark, tables_dir), read_bars(spark, tables_dir))


# --- staged files and the bar table ------------------------------------------------


def choose_staged_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which staged files a reload of each landing folder reads."""
    return staged.choose_staged_files(read_staged_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lines that would fail a load, with reasons.

    Writes the bad lines with their text to a quarantine table and loads the
    chosen files that have no bad line.  Returns the quarantined lines.
    """
    lines = read_staged_lines(spark, tables_dir)
    folder = job_folder(spark, "quarantine_bad_lines", tables_dir)
    bad = staged.quarantine_bad_lines(lines)
    storage.write_versioned(bad, f"{folder}/quarantine")
    quarantined = storage.read_versioned(spark, f"{folder}/quarantine")
    files_with_bad = quarantined.select("drop_id", "file_name").distinct()
    clean_files = staged.clean_rows(lines).join(files_with_bad, ["drop_id", "file_name"], "left_anti")
    storage.write_versioned(clean_files, f"{folder}/loaded")
    return quarantined.select("drop_id", "file_name", "line_no", "reason")


def load_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drop's valid lines loaded, bad lines set aside with reasons.

    Loaded rows are written partitioned by drop and replace all earlier rows of
    the drops that have files to load, also of those whose lines are all bad.
    """
    lines = read_staged_lines(spark, tables_dir)
    folder = job_folder(spark, "load_clean_lines", tables_dir)
    storage.write_versioned(staged.quarantine_bad_lines(lines), f"{folder}/quarantine")
    rows = staged.clean_rows(lines)
    storage.replace_partitions(rows, staged.choose_staged_files(lines).where(~F.col("missing")), f"{folder}/loaded", "drop_id", "file_name")
    schema = T.StructType(
        [
            T.StructField("drop_id", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
        ]
        + BAR_SCHEMA.fields
    )
    return storage.read_partitions(spark, f"{folder}/loaded", schema).select(
        "drop_id", "file_name", "line_no", *BAR_COLUMNS
    )


def reload_stock_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole load job: each landing folder's chosen CSV files replace its rows in the bar table.

    The table is partitioned by drop and created if absent.  A drop with no
    loadable file is reported as an error and a drop with a bad line loads
    nothing; in both cases its earlier rows stay.  Loading the same files
    again gives the same table.  Writes a load report (total rows and
    per-symbol coverage) next to the table.
    """
    lines = read_staged_lines(spark, tables_dir)
    loaded = _reload_drops(spark, lines, lines, job_folder(spark, "reload_stock_data", tables_dir), LOADED_SCHEMA)
    return loaded.select("drop_id", *BAR_COLUMNS)


def load_csv_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load every folder of CSV files below ``landing_dir`` into the bar table; returns the whole table.

    The rules are those of ``reload_stock_data``, on real files: a folder's rows
    are replaced, never added to, and a folder with a bad line or without a CSV
    file keeps its earlier rows.  Such folders are listed beside the table.  Files
    without a byte count as absent.
    """
    schema = T.StructType([*LOADED_SCHEMA.fields, T.StructField("file_name", T.StringType())])
    folder = job_folder(spark, "load_csv_folder", landing_dir)
    loaded = _reload_drops(spark, folders.list_files(spark, landing_dir), folders.read_lines(spark, landing_dir), folder, schema)
    return loaded.select("drop_id", "file_name", *BAR_COLUMNS)


def _reload_drops(spark: SparkSession, files: DataFrame, lines: DataFrame, folder: str, schema: T.StructType) -> DataFrame:
    """Replace the rows of each drop that loads, and write the errors and the load report beside the table."""
    table = f"{folder}/stock_data"
    # One row per staged file: chosen once, read by the load and the error report.
    choice = materialize(staged.choose_staged_files(files), "staged_choice")
    rows = staged.reload_rows(lines, choice).select(*schema.names)
    loading = staged.loading_drops(lines, choice)
    failed = choice.select("drop_id").distinct().join(loading, "drop_id", "left_anti").join(staged.drops_without_files(files, choice).withColumn("missing", F.lit(True)), "drop_id", "left")
    reason = F.when(F.col("missing"), "no CSV file to load").otherwise("a line that does not parse")
    storage.write_versioned(failed.select("drop_id", reason.alias("reason")), f"{folder}/errors")
    if not storage.path_exists(spark, table):
        spark.createDataFrame([], schema).write.partitionBy("drop_id").parquet(table)
    storage.replace_partitions(rows, loading, table, "drop_id", "symbol")
    loaded = storage.read_partitions(spark, table, schema)
    storage.write_versioned(summaries.row_count(loaded), f"{folder}/report_rows")
    storage.write_versioned(summaries.symbol_coverage(loaded), f"{folder}/report_coverage")
    return loaded


def last_loaded_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loading drop, the row count of the symbol loaded last."""
    return staged.last_loaded_count(read_staged_lines(spark, tables_dir))


def write_symbol_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the bar table as one headered CSV dataset per symbol, plus a combined one."""
    bars = read_bars(spark, tables_dir)
    folder = job_folder(spark, "write_symbol_csv", tables_dir)
    storage.write_symbol_csv(bars, f"{folder}/per_symbol")
    storage.write_combined_csv(bars, f"{folder}/all_stocks")
    return storage.read_bars_csv(spark, f"{folder}/per_symbol")


def write_bars_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the bar table clustered by symbol and sorted by date; returns it read back."""
    path = job_folder(spark, "write_bars_parquet", tables_dir)
    storage.write_bars_parquet(read_bars(spark, tables_dir), path)
    return storage.read_bars_parquet(spark, path)


def feature_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch feature job: the five reports over the bar table, stored.

    Writes price summary, moving averages, returns with volatility, top
    volume spikes and RSI, and returns one row per report with its row count.
    The first ten rows of each report, in its own order, lie beside it in
    ``<report>_preview``.
    """
    bars = read_bars(spark, tables_dir)
    folder = job_folder(spark, "feature_report", tables_dir)
    # One pass of the series windows feeds four reports (the features hold one
    # row per bar with its symbol and close); they are written once and read
    # by each report instead of being recomputed.
    feats = materialize(indicators.series_features(bars), "features")
    reports = {
        "price_summary": summaries.price_summary(feats),
        "moving_averages": feats.select("symbol", "date", "close_price", "ma_20", "ma_50"),
        "returns_volatility": feats.where(F.col("daily_return_pct").isNotNull()).select(
            "symbol", "date", "close_price", "daily_return_pct", F.col("volatility").alias("volatility_20d")
        ),
        "top_volume_spikes": indicators.top_volume_spikes(bars),
        "rsi_14": feats.where(F.col("rsi_14").isNotNull()).select(
            "symbol", "date", round_half_away("close_price", 2).alias("close_price"), "rsi_14"
        ),
    }
    counts = []
    for name, df in reports.items():
        written = storage.write_versioned(df, f"{folder}/{name}")
        best = {"price_summary": "avg_close", "top_volume_spikes": "vol_ratio"}.get(name)
        stored = spark.read.parquet(written)
        ordered = stored.orderBy(F.col(best).desc_nulls_last(), *(c for c in ("symbol", "date") if c in stored.columns)) if best else in_series_order(stored)
        storage.write_versioned(ordered.limit(10), f"{folder}/{name}_preview")
        counts.append(spark.read.parquet(written).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
