"""Writing and reading bar datasets: staged CSV exports and stored Parquet tables.

Exports keep every column and value: CSV text is written without trimming
spaces, so symbols such as ``'abc '`` survive, and doubles are written in a
form that reads back to the same value.

Stored Parquet datasets are versioned.  Each write goes to a new version
folder under the dataset path, and readers take the newest version whose
write finished (it has Spark's ``_SUCCESS`` marker).  A failed or interrupted
write therefore never hides the previous data, and rewriting with the same
input replaces rather than appends.  Earlier versions stay on storage until
the owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.schema import BAR_COLUMNS, BAR_SCHEMA

CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
VERSION_PREFIX = "v-"
SUCCESS_MARK = "_SUCCESS"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with the scheme and host of its file system."""
    fs, hpath = _hadoop_fs(spark, path)
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def _row_tie():
    """A per-row id taken right after the scan, used only to split ties.

    Range partitioning puts equal keys in one partition, so a key repeated
    very often would be written by one task; ordering ties by this id lets
    the range bounds fall inside such a group.  The id depends only on how
    the input files are split, which is the same when a task is rerun.
    """
    return F.monotonically_increasing_id()


def write_symbol_csv(bars: DataFrame, path: str) -> None:
    """Headered CSV with all seven columns, one dataset per symbol under ``path``.

    Each symbol's files sit in their own folder (``ticker=<symbol>``; rows
    with a null symbol share one folder).  A copy of the symbol drives the
    folder split, so the ``symbol`` column stays in every file.  Rows are
    range-partitioned by (symbol, date), with ties split by a row id, so a
    symbol (or a repeated row) with very many rows is written by several tasks
    while small symbols share a task.
    """
    out = bars.select(*BAR_COLUMNS).withColumn("ticker", F.col("symbol")).withColumn("_tie", _row_tie())
    (
        out.repartitionByRange("ticker", "date", "_tie")
        .drop("_tie")
        .write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("ticker")
        .csv(path)
    )


def write_combined_csv(bars: DataFrame, path: str) -> bool:
    """All symbols as one headered CSV dataset; no dataset is made for no rows.

    A dataset of an earlier run is then left without rows.  Returns whether any
    were written.
    """
    out = bars.select(*BAR_COLUMNS)
    if out.isEmpty():
        if path_exists(bars.sparkSession, path):
            out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
        return False
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return True


def read_bars_csv(spark: SparkSession, paths, strict: bool = True) -> DataFrame:
    """Headered bar CSV read with the bar schema; fields bind by position.

    With ``strict`` a field that does not parse aborts the read.  Files in
    subfolders are read too, and folder names add no columns.
    """
    reader = (
        spark.read.schema(BAR_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("recursiveFileLookup", "true")
    )
    return reader.csv(paths).select(*BAR_COLUMNS)


def new_version_path(path: str) -> str:
    stamp = f"{int(time.time() * 1000):015d}"
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest finished version folder of a versioned dataset, or None."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARK)):
                names.append(name)
    if not names:
        return None
    return f"{path.rstrip('/')}/{max(names)}"


def write_versioned(df: DataFrame, path: str, partition_by=None) -> str:
    """Write ``df`` as a new version of the dataset at ``path``; returns its folder."""
    target = new_version_path(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_versioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest finished version of a versioned dataset."""
    current = latest_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no finished version under {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current)


def write_bars_parquet(bars: DataFrame, path: str) -> str:
    """Store bars clustered by symbol and sorted by date, as a new version.

    Range partitioning on (symbol, date) keeps each symbol's rows together and
    in order inside the files, so Parquet min/max statistics let symbol and
    date filters skip row groups and files.
    """
    layout = [F.col("symbol").asc_nulls_first(), F.col("date").asc_nulls_last(), F.col("_tie")]
    tagged = bars.select(*BAR_COLUMNS).withColumn("_tie", _row_tie())
    ordered = tagged.repartitionByRange(*layout).drop("_tie").sortWithinPartitions(
        F.col("symbol").asc_nulls_first(),
        F.col("date").asc_nulls_last(),
        F.col("close_price").asc_nulls_first(),
        F.col("volume").asc_nulls_first(),
    )
    return write_versioned(ordered, path)


def read_bars_parquet(spark: SparkSession, path: str) -> DataFrame:
    return read_versioned(spark, path, BAR_SCHEMA)


def ensure_bar_table(spark: SparkSession, path: str, extra: T.StructType | None = None) -> DataFrame:
    """Create an empty bar table at ``path`` if absent; return a scan of it."""
    schema = BAR_SCHEMA if extra is None else T.StructType(BAR_SCHEMA.fields + extra.fields)
    if latest_version(spark, path) is None:
        write_versioned(spark.createDataFrame([], schema), path)
    return read_versioned(spark, path, schema)


def save_series_table(bars: DataFrame, name: str, buckets: int = 64) -> DataFrame:
    """Store bars as the new catalog table ``name`` in buckets of whole series; returns a scan of it.

    Spark knows that a symbol's rows share a bucket, so indicators over the table
    shuffle nothing.  An existing table of that name is an error.
    """
    spread = bars.select(*BAR_COLUMNS).repartition(buckets, "symbol")
    spread.write.bucketBy(buckets, "symbol").sortBy("symbol", "date").format("parquet").saveAsTable(name)
    return bars.sparkSession.table(name)


#: Column that marks the one row of a partition that was replaced by nothing.
EMPTIED = "_emptied"


def read_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that ``replace_partitions`` keeps at ``path``."""
    marked = T.StructType(schema.fields + [T.StructField(EMPTIED, T.BooleanType())])
    return spark.read.schema(marked).parquet(path).where(F.col(EMPTIED).isNull()).drop(EMPTIED)


def replace_partitions(df: DataFrame, loaded: DataFrame, path: str, partition_col: str, *spread_cols: str) -> None:
    """Overwrite the partitions of ``path`` that ``loaded`` names with the rows of ``df``.

    ``loaded`` has one row per partition that loads now, also with no rows.
    Other partitions keep their previous files, so a drop that fails to load
    leaves its earlier rows in place.  Rows are hashed on the
    partition column and ``spread_cols``, so a large partition is written by
    several tasks while each task writes few partitions.
    """
    emptied = loaded.select(partition_col).distinct().join(df.select(partition_col), partition_col, "left_anti")
    (
        df.unionByName(emptied.withColumn(EMPTIED, F.lit(True)), allowMissingColumns=True)
        .repartition(partition_col, *spread_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


COMBINED_MARK = "all_stocks"
COMBINED_NAME = "all_stocks.csv"


def _files_below(spark: SparkSession, data_dir: str) -> list[str]:
    """Paths of all files below ``data_dir``, relative to it (names are metadata only)."""
    fs, root = _hadoop_fs(spark, data_dir)
    if not fs.exists(root):
        return []
    base = fs.makeQualified(root).toString().rstrip("/") + "/"
    found = fs.listFiles(root, True)
    out = []
    while found.hasNext():
        full = found.next().getPath().toString()
        out.append(full[len(base):] if full.startswith(base) else full)
    return out


def choose_csv_files(spark: SparkSession, data_dir: str) -> list[str]:
    """The CSV files a reload of ``data_dir`` reads.

    Every ``.csv`` file whose path below ``data_dir`` does not mention
    ``all_stocks`` is chosen; if there is none, the combined
    ``all_stocks.csv`` (a file or a Spark output folder of that name) is
    chosen instead.  Hidden files (names starting with ``_`` or ``.``) are
    skipped.  Raises ``FileNotFoundError`` when nothing qualifies.
    """
    root = data_dir.rstrip("/")
    files = [
        f
        for f in _files_below(spark, data_dir)
        if f.endswith(".csv") and not any(part.startswith(("_", ".")) for part in f.split("/"))
    ]
    parts = [f for f in files if COMBINED_MARK not in f]
    if parts:
        return [f"{root}/{f}" for f in sorted(parts)]
    combined = [f for f in files if f == COMBINED_NAME or f.startswith(COMBINED_NAME + "/")]
    if combined:
        return [f"{root}/{f}" for f in sorted(combined)]
    raise FileNotFoundError(f"no CSV files to load under {data_dir}")


def read_staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the CSV files a reload of ``data_dir`` chooses, parsed strictly."""
    return read_bars_csv(spark, choose_csv_files(spark, data_dir))


def reload_bars(spark: SparkSession, bars: DataFrame, path: str) -> DataFrame:
    """Replace the bar table at ``path`` with ``bars``; reruns give the same table.

    The input is parsed and written in full to a staging folder first, so a
    bad row fails the reload before the table is touched; the table then
    switches to a new version holding exactly the staged rows.
    """
    from barlytics.sources.workspace import materialize

    staged = materialize(bars.select(*BAR_COLUMNS), "reload_staging")
    write_versioned(staged, path)
    return read_bars_parquet(spark, path)
