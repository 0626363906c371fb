"""Jobs over the stored tables, one per report, chart or maintenance step.

Each function reads what it needs from ``tables_dir`` (a folder holding
``stock_data.parquet``, ``vendor_frames.parquet`` and the other tables),
applies the operators and returns the result as a lazy DataFrame.  Jobs that
write datasets put them under the session's work folder (see
``barlytics.sources.workspace``), in a folder keyed by the job and the input
folder, and return the written data read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.functions.series import in_series_order
from barlytics.operators import adjustments, dashboard, indicators, market, performance, quality, resampling, signals, summaries
from barlytics.operators.correlations import return_correlations as _return_correlations
from barlytics.operators.range_stats import compare_ranges
from barlytics.schema import BAR_COLUMNS
from barlytics.sources import storage
from barlytics.sources.tables import counting_session, read_bars, read_view_requests
from barlytics.sources.workspace import materialize, work_path


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Stable work folder of ``job`` for the tables in ``tables_dir``."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, job, key)


# --- indicators -------------------------------------------------------------


def moving_averages(spark: SparkSession, tables_dir: str, windows=(20, 50), ordered: bool = False) -> DataFrame:
    """Trailing 20-row and 50-row moving averages of close for every bar, sorted by symbol and date if ``ordered``."""
    averages = indicators.moving_averages(read_bars(spark, tables_dir), windows)
    return in_series_order(averages) if ordered else averages


def returns_volatility(spark: SparkSession, tables_dir: str, window: int = 20, ordered: bool = False) -> DataFrame:
    """Daily simple return and 20-row rolling volatility, in percent, sorted by symbol and date if ``ordered``."""
    returns = indicators.returns_volatility(read_bars(spark, tables_dir), window)
    return in_series_order(returns) if ordered else returns


def top_volume_spikes(spark: SparkSession, tables_dir: str, after: str = "2022-01-01", k: int = 20) -> DataFrame:
    """The 20 largest volume spikes over all symbols after a cutoff date."""
    return indicators.top_volume_spikes(read_bars(spark, tables_dir), after=after, k=k)


def rsi_14(spark: SparkSession, tables_dir: str, period: int = 14, ordered: bool = False) -> DataFrame:
    """14-row RSI for every bar after a symbol's first, sorted by symbol and date if ``ordered``."""
    strength = indicators.rsi(read_bars(spark, tables_dir), period)
    return in_series_order(strength) if ordered else strength


def all_volume_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar whose volume exceeds twice its trailing 30-row mean."""
    return indicators.all_volume_spikes(read_bars(spark, tables_dir))


def bar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide feature row per bar, stored clustered by symbol and sorted by date."""
    feats = indicators.bar_features(read_bars(spark, tables_dir))
    path = job_folder(spark, "bar_features", tables_dir)
    # The feature windows already hash-partition rows by symbol, so sorting
    # within partitions clusters each symbol in one file without a shuffle.
    ordered = feats.sortWithinPartitions("symbol", "date")
    storage.write_versioned(ordered, path)
    return storage.read_versioned(spark, path)


# --- summaries ----------------------------------------------------------------


def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, lowest and highest close and the row count per symbol."""
    return summaries.price_summary(read_bars(spark, tables_dir))


def compare_symbols(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Close statistics, total volume and annualised volatility per symbol in a range."""
    return summaries.compare_symbols(read_bars(spark, tables_dir), start, end)


def monthly_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-symbol comparison for every calendar month."""
    return summaries.monthly_compare(read_bars(spark, tables_dir))


def volatility_ranking(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Symbols ranked by annualised volatility, most volatile first."""
    return summaries.volatility_ranking(read_bars(spark, tables_dir), start, end)


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load report: row count and first and last date per symbol."""
    return summaries.symbol_coverage(read_bars(spark, tables_dir))


def list_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct symbols."""
    return summaries.list_symbols(read_bars(spark, tables_dir))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date of the bar table."""
    return summaries.date_bounds(read_bars(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows of the bar table, counted from its files' footers."""
    return summaries.row_count(read_bars(counting_session(spark), tables_dir))


# --- signals ------------------------------------------------------------------


def ma_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the 20-row average crosses the 50-row average."""
    return signals.ma_crossovers(read_bars(spark, tables_dir))


def rsi_zone_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive overbought or oversold RSI rows."""
    return signals.rsi_zone_runs(read_bars(spark, tables_dir))


def spike_day_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every volume spike with the same day's return."""
    return signals.spike_day_returns(read_bars(spark, tables_dir))


def extreme_returns(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Bars whose daily return is at least 50% in size."""
    return signals.extreme_returns(read_bars(spark, tables_dir), threshold)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of the close per symbol."""
    return signals.max_drawdown(read_bars(spark, tables_dir))


# --- market views -------------------------------------------------------------


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market dates inside each symbol's span on which it has no bar."""
    return market.missing_days(read_bars(spark, tables_dir))


def return_correlations(spark: SparkSession, tables_dir: str, min_days: int = 60) -> DataFrame:
    """Pairwise correlation of daily returns between all symbols."""
    return _return_correlations(read_bars(spark, tables_dir), min_days)


def approx_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct symbols with a bar on each date."""
    return market.approx_symbols_per_day(read_bars(spark, tables_dir))


def approx_return_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of daily returns per symbol."""
    return market.approx_return_percentiles(read_bars(spark, tables_dir))


def approx_viewers_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact requests and estimated distinct sessions per requested ticker."""
    return market.approx_viewers_per_ticker(read_view_requests(spark, tables_dir))


# --- data quality ---------------------------------------------------------------


def dedupe_stock_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table without exact repeated rows."""
    return quality.dedupe_bars(read_bars(spark, tables_dir))


def duplicate_bar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that occur more than once, exact repeats told from conflicts."""
    return quality.duplicate_bar_keys(read_bars(spark, tables_dir))


def bar_sanity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars breaking basic price and volume rules, quarantined with counts per reason."""
    flags = quality.bar_sanity_flags(read_bars(spark, tables_dir))
    folder = job_folder(spark, "bar_sanity_flags", tables_dir)
    storage.write_versioned(flags, f"{folder}/quarantine")
    stored = storage.read_versioned(spark, f"{folder}/quarantine")
    storage.write_versioned(quality.sanity_reason_counts(stored), f"{folder}/reason_counts")
    return stored


# --- dashboard ------------------------------------------------------------------


def symbol_history_slice(spark: SparkSession, tables_dir: str, symbol=dashboard.DEFAULT_SYMBOL,
                         start=dashboard.DEFAULT_START, end=dashboard.DEFAULT_END) -> DataFrame:
    """Raw bars of one symbol in an inclusive date range."""
    return dashboard.symbol_history_slice(read_bars(spark, tables_dir), symbol, start, end)


def symbol_moving_averages(spark: SparkSession, tables_dir: str, symbol=dashboard.DEFAULT_SYMBOL,
                           start=dashboard.DEFAULT_START, end=dashboard.DEFAULT_END) -> DataFrame:
    """Price chart of one symbol: close with 20-row and 50-row averages."""
    return dashboard.symbol_moving_averages(read_bars(spark, tables_dir), symbol, start, end)


def symbol_returns_volatility(spark: SparkSession, tables_dir: str, symbol=dashboard.DEFAULT_SYMBOL,
                              start=dashboard.DEFAULT_START, end=dashboard.DEFAULT_END) -> DataFrame:
    """Return chart of one symbol: daily return and 20-row volatility."""
    return dashboard.symbol_returns_volatility(read_bars(spark, tables_dir), symbol, start, end)


def symbol_rsi(spark: SparkSession, tables_dir: str, symbol=dashboard.DEFAULT_SYMBOL,
               start=dashboard.DEFAULT_START, end=dashboard.DEFAULT_END) -> DataFrame:
    """RSI chart of one symbol."""
    return dashboard.symbol_rsi(read_bars(spark, tables_dir), symbol, start, end)


def symbol_volume_profile(spark: SparkSession, tables_dir: str, symbol=dashboard.DEFAULT_SYMBOL,
                          start=dashboard.DEFAULT_START, end=dashboard.DEFAULT_END) -> DataFrame:
    """Volume chart of one symbol: mean volume, ratio and spike flag."""
    return dashboard.symbol_volume_profile(read_bars(spark, tables_dir), symbol, start, end)


def return_direction(spark: SparkSession, tables_dir: str, symbol=dashboard.DEFAULT_SYMBOL,
                     start=dashboard.DEFAULT_START, end=dashboard.DEFAULT_END) -> DataFrame:
    """The return chart's rows labelled up or down."""
    returns = dashboard.symbol_returns_volatility(read_bars(spark, tables_dir), symbol, start, end)
    return dashboard.return_direction(returns)


def rsi_zones(spark: SparkSession, tables_dir: str, symbol=dashboard.DEFAULT_SYMBOL,
              start=dashboard.DEFAULT_START, end=dashboard.DEFAULT_END) -> DataFrame:
    """The RSI chart's rows labelled overbought, oversold or neutral."""
    return dashboard.rsi_zones(dashboard.symbol_rsi(read_bars(spark, tables_dir), symbol, start, end))


def view_request_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dashboard request resolved to its symbol, range and bar count."""
    return dashboard.view_request_ranges(read_view_requests(spark, tables_dir), read_bars(spark, tables_dir))


def dashboard_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request's chart rows, stored clustered by request.

    Also stores the ticker picker's symbol list and the default date range,
    the two inputs the dashboard resolves requests with.
    """
    bars = read_bars(spark, tables_dir)
    folder = job_folder(spark, "dashboard_views", tables_dir)
    storage.write_versioned(summaries.list_symbols(bars).coalesce(1), f"{folder}/symbols")
    storage.write_versioned(summaries.date_bounds(bars), f"{folder}/date_bounds")
    views = dashboard.dashboard_views(read_view_requests(spark, tables_dir), bars)
    # Each request's rows come together and in order; they are stored as they come.
    storage.write_versioned(views, f"{folder}/views")
    return storage.read_versioned(spark, f"{folder}/views")


def dashboard_compare_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-symbol comparison for every distinct requested date range."""
    bars = read_bars(spark, tables_dir)
    resolved = dashboard.resolve_requests(read_view_requests(spark, tables_dir), bars)
    ranges_ = resolved.where(F.col("start") <= F.col("end")).select("start", "end").distinct()
    return compare_ranges(bars, ranges_)


# --- resampling ---------------------------------------------------------------


def weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low, close and volume per symbol and week."""
    return resampling.weekly_bars(read_bars(spark, tables_dir))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, how many symbols rose, fell, stood still or closed above their 50-row average."""
    return resampling.market_breadth(read_bars(spark, tables_dir))


# --- performance and adjusted prices ------------------------------------------


def trailing_returns(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Latest close and return over 1, 3 and 12 months and the year to date, as of the table's last date."""
    bars = read_bars(spark, tables_dir)
    return performance.trailing_returns(bars, as_of or bars.agg(F.max("date")).first()[0])


def index_correlation(spark: SparkSession, tables_dir: str, index: str = "^QXA") -> DataFrame:
    """Correlation and beta of each symbol's daily returns against the market index's."""
    return performance.index_correlation(read_bars(spark, tables_dir), index)


def signal_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every signal with the returns after it, stored beside a summary per signal."""
    folder = job_folder(spark, "signal_outcomes", tables_dir)
    storage.write_versioned(performance.signal_outcomes(read_bars(spark, tables_dir)), f"{folder}/outcomes")
    stored = storage.read_versioned(spark, f"{folder}/outcomes")
    storage.write_versioned(performance.outcomes_by_signal(stored), f"{folder}/by_signal")
    return stored


def symbol_split_adjustments(spark: SparkSession, tables_dir: str, tolerance: float = 0.1) -> DataFrame:
    """Daily prices adjusted for splits found in the closes, stored beside the list of splits for review."""
    folder = job_folder(spark, "symbol_split_adjustments", tables_dir)
    storage.write_versioned(adjustments.split_adjustments(read_bars(spark, tables_dir), tolerance), f"{folder}/adjusted")
    stored = storage.read_versioned(spark, f"{folder}/adjusted")
    storage.write_versioned(stored.where("split_ratio is not null").select("symbol", "date", "split_ratio"), f"{folder}/splits")
    return stored


def repair_bar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sound row per symbol and date, stored beside all rows left out and counts per reason."""
    folder = job_folder(spark, "repair_bar_table", tables_dir)
    judged = materialize(adjustments.judge_bars(read_bars(spark, tables_dir)), "judged_bars")
    kept = judged.where("n_kept = 1").withColumn("symbol", F.col("clean_symbol")).select(*BAR_COLUMNS)
    storage.write_versioned(kept, f"{folder}/repaired")
    left_out = judged.where("n_rows > n_kept").select(*BAR_COLUMNS, (F.col("n_rows") - F.col("n_kept")).alias("n_rows"), "reason")
    storage.write_versioned(left_out, f"{folder}/left_out")
    counts = left_out.groupBy("reason").agg(F.sum("n_rows").alias("n_rows"))
    total = judged.agg(F.coalesce(F.sum("n_kept"), F.lit(0)).alias("n_rows")).select(F.lit("kept").alias("reason"), "n_rows")
    storage.write_versioned(counts.unionByName(total), f"{folder}/report")
    return storage.read_versioned(spark, f"{folder}/repaired")
