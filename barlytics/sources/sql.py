"""Reference SQL for the ingest jobs, written for an engine with DuckDB's dialect.

Each statement reads the stored tables as views under their table names
(``vendor_frames``, ``fetch_requests``, ``staged_lines``, ``stock_data``) and
states what the matching job returns with its default parameters.  The tests
run them in DuckDB and compare the results with the Spark jobs.
"""

UPSERT_LATEST_BARS_SQL = """
SELECT ticker AS symbol, date, open AS open_price, high AS high_price, low AS low_price,
       close AS close_price, volume, fetch_id
FROM vendor_frames
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY ticker, date
  ORDER BY (open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL) DESC,
           fetched_at DESC, fetch_id DESC) = 1
"""

FIRST_DELIVERIES_SQL = """
SELECT fetch_id, ticker, date, open, high, low, close, volume
FROM vendor_frames
QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id) = 1
"""

DETECT_REVISIONS_SQL = """
WITH c AS (SELECT * FROM vendor_frames WHERE close IS NOT NULL),
f AS (SELECT ticker, date, close AS first_close FROM c
      QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id) = 1),
l AS (SELECT ticker, date, close AS last_close FROM c
      QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC) = 1),
g AS (SELECT ticker, date, COUNT(DISTINCT close) AS versions, COUNT(DISTINCT fetch_id) AS fetches
      FROM c GROUP BY ticker, date)
SELECT g.ticker, g.date, versions, first_close, last_close,
       (last_close / NULLIF(first_close, 0) - 1) * 100 AS change_pct, fetches
FROM g JOIN f USING (ticker, date) JOIN l USING (ticker, date)
WHERE versions >= 2
"""

PARTIAL_BAR_CORRECTIONS_SQL = """
WITH v AS (SELECT *, date = CAST(timezone('UTC', fetched_at) AS DATE) AS prov FROM vendor_frames),
p AS (SELECT * FROM v WHERE prov
      QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY fetched_at, fetch_id) = 1),
l AS (SELECT * FROM v
      QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT p.ticker, p.date, p.close AS provisional_close, p.volume AS provisional_volume,
       l.close AS final_close, l.volume AS final_volume
FROM p JOIN l ON p.ticker = l.ticker AND p.date = l.date
WHERE l.fetched_at > p.fetched_at
"""

SPLIT_DIVIDEND_EVENTS_SQL = """
SELECT ticker, date, dividends AS dividend, stock_splits AS split_ratio, COUNT(DISTINCT fetch_id) AS fetches
FROM vendor_frames WHERE dividends <> 0 OR stock_splits <> 0
GROUP BY ticker, date, dividends, stock_splits
"""

DOWNLOAD_COUNTS_SQL = """
WITH n AS (SELECT fetch_id, COUNT(*) AS rows FROM vendor_frames GROUP BY fetch_id),
f AS (SELECT r.*, COALESCE(n.rows, 0) AS rows FROM fetch_requests r LEFT JOIN n USING (fetch_id)),
latest AS (SELECT ticker, rows AS latest_rows FROM f WHERE status = 'ok'
           QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT f.ticker, COUNT(*) AS fetches,
       COUNT(*) FILTER (WHERE status = 'empty') AS empty,
       COUNT(*) FILTER (WHERE status = 'error') AS failed,
       CAST(SUM(rows) AS BIGINT) AS rows,
       CAST(COALESCE(ANY_VALUE(latest.latest_rows), 0) AS BIGINT) AS latest_rows
FROM f LEFT JOIN latest USING (ticker) GROUP BY f.ticker
"""

FETCH_AND_STAGE_SQL = """
WITH n AS (SELECT fetch_id, COUNT(*) AS rows FROM vendor_frames GROUP BY fetch_id),
chosen AS (
  SELECT r.ticker, r.fetch_id FROM fetch_requests r JOIN n USING (fetch_id) WHERE n.rows > 0
  QUALIFY ROW_NUMBER() OVER (PARTITION BY r.ticker ORDER BY r.fetched_at DESC, r.fetch_id DESC) = 1
)
SELECT c.ticker AS symbol, v.date, v.open AS open_price, v.high AS high_price, v.low AS low_price,
       v.close AS close_price, v.volume
FROM vendor_frames v JOIN chosen c USING (fetch_id)
WHERE v.date >= DATE '2020-01-01' AND v.date < DATE '2024-12-31'
"""

RESUME_FETCH_INGEST_SQL = """
SELECT v.fetch_id, v.ticker AS symbol, v.date, v.open AS open_price, v.high AS high_price,
       v.low AS low_price, v.close AS close_price, v.volume
FROM vendor_frames v JOIN fetch_requests r USING (fetch_id) WHERE r.status = 'ok'
"""

STREAM_DOWNLOAD_COUNTS_SQL = """
SELECT ticker, COUNT(*) AS rows, COUNT(DISTINCT fetch_id) AS fetches,
       timezone('UTC', MAX(fetched_at)) AS last_fetched_at, MIN(date) AS first_date, MAX(date) AS last_date
FROM vendor_frames GROUP BY ticker
"""

STREAM_VIEW_COUNTS_SQL = """
WITH u AS (SELECT DISTINCT ON (request_id) * FROM view_requests)
SELECT date_trunc('hour', timezone('UTC', requested_at)) AS window_start, ticker,
       COUNT(DISTINCT request_id) AS requests, COUNT(DISTINCT session_id) AS sessions
FROM u GROUP BY 1, 2
"""

RECONCILE_VENDOR_TABLE_SQL = f"""
WITH v AS (SELECT symbol, date, close_price AS vendor_close FROM ({UPSERT_LATEST_BARS_SQL})),
t AS (SELECT symbol, date, COUNT(*) AS n, ANY_VALUE(close_price) AS close
      FROM stock_data WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date),
vs AS (SELECT symbol, MIN(date) AS lo, MAX(date) AS hi FROM v GROUP BY symbol),
ts AS (SELECT symbol, MIN(date) AS lo, MAX(date) AS hi FROM t GROUP BY symbol),
o AS (SELECT symbol, GREATEST(vs.lo, ts.lo) AS lo, LEAST(vs.hi, ts.hi) AS hi FROM vs JOIN ts USING (symbol)),
b AS (
  SELECT COALESCE(v.symbol, t.symbol) AS symbol, COALESCE(v.date, t.date) AS date,
         v.symbol IS NOT NULL AS in_v, t.symbol IS NOT NULL AS in_t, t.n,
         CASE WHEN t.n = 1 THEN t.close END AS table_close, v.vendor_close
  FROM v FULL OUTER JOIN t ON v.symbol = t.symbol AND v.date = t.date
),
s AS (
  SELECT b.*, CASE
    WHEN in_v AND NOT in_t THEN 'missing_in_table'
    WHEN in_t AND NOT in_v THEN 'missing_in_vendor'
    WHEN n > 1 THEN 'ambiguous'
    WHEN (table_close IS NULL) <> (vendor_close IS NULL)
      OR ABS(table_close - vendor_close) > 1e-9 * GREATEST(ABS(table_close), ABS(vendor_close)) THEN 'differs'
  END AS status
  FROM b JOIN o USING (symbol) WHERE b.date BETWEEN o.lo AND o.hi
)
SELECT symbol, date, status, table_close, vendor_close FROM s WHERE status IS NOT NULL
"""

# Lines of the staged files with the trailing carriage return and, on line 1,
# the byte-order mark removed, split into comma-separated fields.
STAGED_FIELDS = """
SELECT drop_id, file_name, line_no, line, t AS text, string_split(t, ',') AS f
FROM (
  SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')
                 ELSE regexp_replace(line, '\\r$', '') END AS t
  FROM staged_lines
)
"""

DATA_LINE_REASON = """
CASE
  WHEN len(f) <> 7 THEN 'fields'
  WHEN NOT (regexp_matches(f[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?$')
            AND try_strptime(substr(f[2], 1, 10), '%Y-%m-%d') IS NOT NULL) THEN 'date'
  WHEN NOT ((f[3] = '' OR regexp_matches(f[3], '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
        AND (f[4] = '' OR regexp_matches(f[4], '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
        AND (f[5] = '' OR regexp_matches(f[5], '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
        AND (f[6] = '' OR regexp_matches(f[6], '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
        AND (f[7] = '' OR regexp_matches(f[7], '^[+-]?[0-9]+(\\.0+)?$'))) THEN 'number'
END
"""

PARSED_BAR = """
NULLIF(f[1], '') AS symbol,
CAST(strptime(substr(f[2], 1, 10), '%Y-%m-%d') AS DATE) AS date,
CAST(NULLIF(f[3], '') AS DOUBLE) AS open_price,
CAST(NULLIF(f[4], '') AS DOUBLE) AS high_price,
CAST(NULLIF(f[5], '') AS DOUBLE) AS low_price,
CAST(NULLIF(f[6], '') AS DOUBLE) AS close_price,
CAST(regexp_extract(NULLIF(f[7], ''), '^[+-]?[0-9]+') AS BIGINT) AS volume
"""

CHOOSE_STAGED_FILES_SQL = """
WITH files AS (SELECT DISTINCT drop_id, file_name FROM staged_lines),
csv AS (SELECT *, NOT contains(regexp_extract(file_name, '[^/]*$'), 'all_stocks') AS part
        FROM files WHERE suffix(file_name, '.csv')),
d AS (SELECT drop_id, bool_or(part) AS has_parts FROM csv GROUP BY drop_id),
chosen AS (
  SELECT csv.drop_id, csv.file_name FROM csv JOIN d USING (drop_id)
  WHERE (has_parts AND part) OR (NOT has_parts AND file_name = 'data/all_stocks.csv')
)
SELECT drop_id, file_name, CAST(ROW_NUMBER() OVER (PARTITION BY drop_id ORDER BY file_name) AS INTEGER)
         AS load_order, FALSE AS missing
FROM chosen
UNION ALL
SELECT DISTINCT drop_id, NULL, NULL, TRUE FROM files WHERE drop_id NOT IN (SELECT drop_id FROM chosen)
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH l AS ({STAGED_FIELDS}),
r AS (
  SELECT *, CASE
    WHEN line_no = 1 AND text <> 'symbol,date,open_price,high_price,low_price,close_price,volume' THEN 'header'
    WHEN line_no = 1 THEN NULL
    WHEN text = '' THEN NULL
    ELSE {DATA_LINE_REASON}
  END AS reason
  FROM l WHERE suffix(file_name, '.csv')
)
SELECT drop_id, file_name, line_no, reason FROM r WHERE reason IS NOT NULL
"""

CHOSEN_DATA_LINES = f"""
SELECT l.*, c.load_order, {DATA_LINE_REASON} AS reason
FROM ({STAGED_FIELDS}) l
JOIN ({CHOOSE_STAGED_FILES_SQL}) c ON c.drop_id = l.drop_id AND c.file_name = l.file_name
WHERE NOT c.missing AND l.line_no > 1 AND l.text <> ''
"""

RELOAD_STOCK_DATA_SQL = f"""
WITH d AS ({CHOSEN_DATA_LINES})
SELECT drop_id, {PARSED_BAR} FROM d
WHERE drop_id NOT IN (SELECT drop_id FROM d WHERE reason IS NOT NULL)
"""

LOAD_CLEAN_LINES_SQL = f"""
WITH d AS ({CHOSEN_DATA_LINES})
SELECT drop_id, file_name, line_no, {PARSED_BAR} FROM d WHERE reason IS NULL
"""

LAST_LOADED_COUNT_SQL = f"""
WITH d AS ({CHOSEN_DATA_LINES}),
ok AS (SELECT drop_id, load_order, line_no, {PARSED_BAR} FROM d
       WHERE drop_id NOT IN (SELECT drop_id FROM d WHERE reason IS NOT NULL)),
last AS (SELECT drop_id, symbol FROM ok
         QUALIFY ROW_NUMBER() OVER (PARTITION BY drop_id ORDER BY load_order DESC, line_no DESC) = 1)
SELECT last.drop_id, last.symbol,
       (SELECT COUNT(*) FROM ok WHERE ok.drop_id = last.drop_id AND ok.symbol = last.symbol) AS n_rows
FROM last
"""

STOCK_DATA_SQL = "SELECT * FROM stock_data"
