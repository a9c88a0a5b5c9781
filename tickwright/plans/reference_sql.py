"""Reference SQL in the DuckDB dialect for the jobs of :mod:`tickwright.plans.queries`.

The statements run over views named after the archive tables (raw_ticks,
ticker_payloads, panel_requests); calendar parts are taken in UTC and time
differences in epoch microseconds, whatever the session's time zone. Each states what its job
returns, independently of how the job computes it; the tests run both and
compare. Dashboard statements use the same panel defaults as the jobs.

DuckDB differs from Spark in a few places, spelled out here: ascending order
puts NULLs last unless told otherwise, FLOAT / FLOAT stays a float, and
standard deviation over an infinite value raises, so non-finite values are
counted aside and give NaN.
"""

from tickwright.operators.candles import DAILY_OHLC_SQL_BODY
from tickwright.operators.clean import CLEAN_TICKS_SQL
from tickwright.operators.indicators import PROCESSED_ROWS_SQL
from tickwright.operators.quality import RAW_RECORD_COUNTS_SQL
from tickwright.operators.reports import SYMBOL_STATS_SQL_BODY
from tickwright.plans.queries import ALERT_THRESHOLD_PCT, FLAGSHIP, PANEL_END, PANEL_START

_START = f"TIMESTAMPTZ '{PANEL_START.isoformat(sep=' ')}'"
_END = f"TIMESTAMPTZ '{PANEL_END.isoformat(sep=' ')}'"
_IN_RANGE = f"timestamp >= {_START} AND timestamp <= {_END}"
_SERIES = "PARTITION BY symbol ORDER BY timestamp ASC NULLS FIRST, price ASC"


def _over_processed(body: str) -> str:
    return "WITH processed AS (" + PROCESSED_ROWS_SQL + ")" + body


def _over_clean(body: str) -> str:
    return "WITH clean AS (" + CLEAN_TICKS_SQL + ")" + body


def _stddev(x: str) -> str:
    """Sample deviation with Spark's rules: NULL under two values, NaN with a non-finite one."""
    return (
        f"CASE WHEN COUNT({x}) < 2 THEN NULL "
        f"WHEN SUM(CASE WHEN {x} IS NOT NULL AND NOT isfinite({x}) THEN 1 ELSE 0 END) > 0 THEN CAST('nan' AS DOUBLE) "
        f"ELSE STDDEV_SAMP(CASE WHEN isfinite({x}) THEN {x} END) END"
    )


def _finite(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite({x}))"


TOP_AVG_PRICE_REPORT_SQL = _over_processed(
    SYMBOL_STATS_SQL_BODY + " ORDER BY avg_price DESC, symbol LIMIT 10"
)

VOLATILITY_BY_SYMBOL_SQL = _over_processed(
    f" SELECT symbol, {_stddev('price_change_pct')} AS volatility FROM processed WHERE {_IN_RANGE} GROUP BY symbol"
)

DASHBOARD_VOLATILITY_TOP10_SQL = (
    "SELECT * FROM (" + VOLATILITY_BY_SYMBOL_SQL + ") ORDER BY volatility DESC NULLS LAST, symbol LIMIT 10"
)

PRICE_RANGE_SQL = _over_processed(
    f" SELECT MAX(price) AS max_price, MIN(price) AS min_price FROM processed"
    f" WHERE symbol = '{FLAGSHIP}' AND {_IN_RANGE}"
)

LATEST_PRICE_BY_SYMBOL_SQL = _over_processed(
    f""" , ranked AS (
  SELECT symbol, timestamp, price,
         ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY timestamp DESC NULLS LAST, price DESC) AS rn
  FROM processed WHERE {_IN_RANGE})
SELECT symbol, timestamp, price FROM ranked WHERE rn = 1"""
)

DASHBOARD_SYMBOL_SUMMARY_SQL = _over_processed(
    f""" SELECT MAX(price) AS max_price, MIN(price) AS min_price,
       struct_extract(MAX(struct_pack(t := timestamp, p := price)), 'p') AS current_price
FROM processed WHERE symbol = '{FLAGSHIP}' AND {_IN_RANGE}"""
)

# The rows that landed before the last week, and those outside every file that landed on its first day.
_NEWEST = "(SELECT MAX(landed_at) FROM raw_ticks)"
_EARLIER_ROWS = f"(SELECT * FROM raw_ticks WHERE landed_at < {_NEWEST} - INTERVAL 168 HOUR)"
_UTC_DAY = "CAST(timezone('UTC', CAST({} AS TIMESTAMPTZ)) AS DATE)"
_KEPT_ROWS = (
    "(SELECT * FROM raw_ticks WHERE source_file NOT IN (SELECT source_file FROM raw_ticks WHERE "
    f"{_UTC_DAY.format('landed_at')} = {_UTC_DAY.format(_NEWEST)} - 7))"
)

WITHDRAW_LANDED_FILES_SQL = PROCESSED_ROWS_SQL.replace("FROM raw_ticks", f"FROM {_KEPT_ROWS}")

RETRY_FAILED_RUN_SQL = f"""
SELECT date, CAST(SUM(earlier) AS BIGINT) AS rows_before, CAST(SUM(1 - earlier) AS BIGINT) AS rows_after
FROM (SELECT date, 0 AS earlier FROM ({PROCESSED_ROWS_SQL})
      UNION ALL SELECT date, 1 AS earlier FROM ({PROCESSED_ROWS_SQL.replace("FROM raw_ticks", f"FROM {_EARLIER_ROWS}")}))
GROUP BY date
"""

DASHBOARD_SYMBOL_LIST_SQL = _over_processed(" SELECT DISTINCT symbol FROM processed WHERE price > 0")

DASHBOARD_PRICE_SERIES_SQL = _over_processed(
    f" SELECT timestamp, price, moving_avg FROM processed WHERE symbol = '{FLAGSHIP}' AND {_IN_RANGE}"
    " ORDER BY timestamp ASC NULLS FIRST, price ASC"
)

# Copies of one (timestamp, price) tie in series order; the later copy is the
# one whose previous price equals its own.
_LAST_ORDER = (
    "timestamp DESC NULLS LAST, price DESC, "
    "(CASE WHEN previous_price = price THEN 1 ELSE 0 END) DESC"
)

DASHBOARD_VARIATION_SQL = _over_processed(
    f""" , r AS (
  SELECT symbol, price, price_change_pct,
         ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY timestamp ASC NULLS FIRST, price ASC) AS first_rn,
         ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY {_LAST_ORDER}) AS last_rn,
         COUNT(*) OVER (PARTITION BY symbol) AS n
  FROM processed WHERE {_IN_RANGE})
SELECT l.symbol, l.price_change_pct AS last_change_pct,
       CASE WHEN l.n = 1 THEN 0.0
            ELSE (CAST(l.price AS DOUBLE) - CAST(f.price AS DOUBLE)) / CAST(f.price AS DOUBLE) * 100 END AS period_change_pct
FROM r l JOIN r f ON l.symbol = f.symbol AND f.first_rn = 1
WHERE l.last_rn = 1"""
)

PRICE_ALERTS_SQL = _over_processed(
    f" SELECT * FROM processed WHERE price_change_pct IS NOT NULL"
    f" AND (abs(price_change_pct) >= {ALERT_THRESHOLD_PCT} OR isnan(price_change_pct))"
)


def _candles(unit: str, name: str) -> str:
    return _over_processed(
        f""" SELECT symbol, date_trunc('{unit}', timezone('UTC', timestamp)) AS {name},
       arg_min(price, (timestamp, price)) AS open, MAX(price) AS high, MIN(price) AS low,
       arg_max(price, (timestamp, price)) AS close, COUNT(*) AS ticks
FROM processed WHERE timestamp IS NOT NULL GROUP BY ALL"""
    )


HOURLY_CANDLES_SQL = _candles("hour", "hour_start")
MINUTE_CANDLES_SQL = _candles("minute", "minute_start")

DAILY_SYMBOL_STATS_SQL = _over_processed(
    f""" SELECT symbol, date, COUNT(*) AS ticks, AVG(CAST(price AS DOUBLE)) AS avg_price,
       MAX(price_change_pct) AS max_change, MIN(price_change_pct) AS min_change,
       {_stddev('price_change_pct')} AS volatility
FROM processed WHERE date IS NOT NULL GROUP BY symbol, date"""
)

DAILY_TOP_MOVERS_SQL = _over_processed(
    f""" , day AS ({DAILY_OHLC_SQL_BODY}), moves AS (
  SELECT date, symbol, (CAST(close AS DOUBLE) - CAST(open AS DOUBLE)) / CAST(open AS DOUBLE) * 100 AS day_change_pct
  FROM day), kept AS (SELECT * FROM moves WHERE NOT isnan(day_change_pct))
SELECT date, 'up' AS direction, rn AS rank, symbol, day_change_pct FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY date ORDER BY day_change_pct DESC, symbol) AS INTEGER) AS rn FROM kept)
WHERE rn <= 10
UNION ALL
SELECT date, 'down' AS direction, rn AS rank, symbol, day_change_pct FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY date ORDER BY day_change_pct ASC, symbol) AS INTEGER) AS rn FROM kept)
WHERE rn <= 10"""
)

DAILY_TOP_VOLATILE_SQL = (
    "WITH stats AS (" + DAILY_SYMBOL_STATS_SQL + """)
SELECT date, rn AS rank, symbol, volatility FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY date ORDER BY volatility DESC, symbol) AS INTEGER) AS rn
  FROM stats WHERE volatility IS NOT NULL AND NOT isnan(volatility))
WHERE rn <= 10"""
)

INTRADAY_HOUR_PROFILE_SQL = _over_processed(
    f""" SELECT CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour_of_day, COUNT(*) AS ticks,
       AVG(abs(price_change_pct)) AS mean_abs_change
FROM processed WHERE timestamp IS NOT NULL AND {_finite('price_change_pct')} GROUP BY ALL"""
)

ROLLING_VOLATILITY_24_SQL = _over_processed(
    f""" SELECT symbol, timestamp, price,
       CASE WHEN COUNT(price_change_pct) OVER w < 2 THEN NULL
            WHEN SUM(CASE WHEN price_change_pct IS NOT NULL AND NOT isfinite(price_change_pct) THEN 1 ELSE 0 END) OVER w > 0
                 THEN CAST('nan' AS DOUBLE)
            ELSE STDDEV_SAMP(CASE WHEN isfinite(price_change_pct) THEN price_change_pct END) OVER w END AS rolling_volatility
FROM processed
WINDOW w AS ({_SERIES} ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"""
)

ROLLING_24H_CHANGE_SQL = _over_processed(
    """ , timed AS (SELECT symbol, timestamp, price FROM processed WHERE timestamp IS NOT NULL),
ref_time AS (
  SELECT a.symbol, a.timestamp, a.price, b.timestamp AS ref_ts
  FROM timed a ASOF LEFT JOIN (SELECT DISTINCT symbol, timestamp FROM timed) b
    ON a.symbol = b.symbol AND epoch_us(a.timestamp) - 86400000000 >= epoch_us(b.timestamp)),
ref_price AS (SELECT symbol, timestamp AS ref_ts, MAX(price) AS ref_price FROM timed GROUP BY ALL)
SELECT r.symbol, r.timestamp, r.price, p.ref_price,
       (CAST(r.price AS DOUBLE) - CAST(p.ref_price AS DOUBLE)) / CAST(p.ref_price AS DOUBLE) * 100 AS change_24h_pct
FROM ref_time r LEFT JOIN ref_price p ON r.symbol = p.symbol AND r.ref_ts = p.ref_ts"""
)

MAX_DRAWDOWN_SQL = _over_processed(
    f""" , peaks AS (
  SELECT symbol, timestamp, price,
         MAX(price) OVER ({_SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM processed WHERE isfinite(price)),
dd AS (
  SELECT *, (CAST(peak AS DOUBLE) - CAST(price AS DOUBLE)) / CAST(peak AS DOUBLE) * 100 AS drawdown FROM peaks),
best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY drawdown DESC, timestamp ASC NULLS FIRST, price ASC) AS rn
  FROM dd)
SELECT symbol, drawdown AS max_drawdown_pct, peak AS peak_price, price AS trough_price FROM best WHERE rn = 1"""
)

SERIES_GAPS_SQL = _over_processed(
    """ , instants AS (SELECT DISTINCT symbol, timestamp FROM processed WHERE timestamp IS NOT NULL),
steps AS (
  SELECT symbol, LAG(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS gap_start, timestamp AS gap_end
  FROM instants)
SELECT symbol, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM steps WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) > 2 * 3600000000"""
)

SYMBOL_LIFECYCLE_SQL = _over_clean(
    """ SELECT symbol, MIN(timestamp) AS first_seen, MAX(timestamp) AS last_seen, COUNT(*) AS ticks,
       COUNT(DISTINCT CAST(timezone('UTC', timestamp) AS DATE)) AS active_days
FROM clean GROUP BY symbol"""
)

STALE_SYMBOLS_SQL = _over_clean(
    """ , last AS (SELECT symbol, MAX(timestamp) AS last_seen FROM clean WHERE timestamp IS NOT NULL GROUP BY symbol),
newest AS (SELECT MAX(last_seen) AS t FROM last)
SELECT symbol, last_seen, (epoch_us((SELECT t FROM newest)) - epoch_us(last_seen)) / 3600000000.0 AS hours_stale
FROM last WHERE (epoch_us((SELECT t FROM newest)) - epoch_us(last_seen)) > 24 * 3600000000"""
)

DEDUPE_TICKS_SQL = _over_clean(" SELECT symbol, timestamp, price, COUNT(*) AS copies FROM clean GROUP BY ALL")

NATURAL_KEY_CONFLICTS_SQL = _over_clean(
    """ SELECT symbol, timestamp, COUNT(DISTINCT price) AS distinct_prices, MIN(price) AS min_price, MAX(price) AS max_price
FROM clean WHERE timestamp IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT price) >= 2"""
)

# Landed rows checked one by one: the parsed time, the typed price and the quote test.
_TYPED_ROWS = r"""
WITH checked AS (
  SELECT r.*,
         CASE WHEN regexp_full_match(r.timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN CAST(CASE WHEN regexp_matches(r.timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN r.timestamp ELSE r.timestamp || 'Z' END AS TIMESTAMPTZ)
         END AS ts,
         COALESCE(suffix(r.symbol, 'USDT'), false) AS quoted,
         NULLIF(regexp_extract(r.price, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|[+-]?NaN)\s*$', 1), '') AS txt
  FROM raw_ticks r
), typed AS (
  SELECT *, COALESCE(TRY_CAST(txt AS FLOAT),
                     CASE WHEN TRY_CAST(txt AS DOUBLE) > 1 THEN CAST('inf' AS FLOAT)
                          WHEN TRY_CAST(txt AS DOUBLE) < -1 THEN CAST('-inf' AS FLOAT)
                          WHEN TRY_CAST(txt AS DOUBLE) IS NOT NULL THEN CAST(0 AS FLOAT) END) AS p
  FROM checked
)
"""

QUARANTINE_BAD_ROWS_SQL = _TYPED_ROWS + """
SELECT source_file, landed_at, symbol, price, timestamp, reason FROM (
  SELECT *, CASE WHEN symbol IS NULL THEN 'no_symbol'
                 WHEN NOT quoted THEN 'other_quote'
                 WHEN p IS NULL THEN 'bad_price'
                 WHEN isnan(p) THEN 'nan_price'
                 WHEN p <= 0 THEN 'non_positive_price'
                 WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM typed) WHERE reason IS NOT NULL"""

RAW_FILE_QUALITY_SQL = _TYPED_ROWS + """
, flagged AS (SELECT *, quoted AND p > 0 AND NOT isnan(p) AS valid FROM typed),
dist AS (SELECT source_file, COUNT(*) AS n FROM (SELECT DISTINCT source_file, landed_at, symbol, price, timestamp FROM raw_ticks) GROUP BY source_file)
SELECT f.source_file, MIN(landed_at) AS landed_at, COUNT(*) AS raw_rows,
       SUM(CASE WHEN valid THEN 1 ELSE 0 END) AS valid_ticks,
       SUM(CASE WHEN NOT quoted THEN 1 ELSE 0 END) AS other_quote_rows,
       SUM(CASE WHEN quoted AND NOT COALESCE(valid, false) THEN 1 ELSE 0 END) AS bad_price_rows,
       SUM(CASE WHEN valid AND ts IS NULL THEN 1 ELSE 0 END) AS bad_time_rows,
       COUNT(*) - MAX(d.n) AS repeated_rows
FROM flagged f JOIN dist d ON f.source_file = d.source_file GROUP BY f.source_file"""

LATE_ARRIVALS_SQL = _TYPED_ROWS + """
SELECT source_file, symbol, ts AS timestamp, landed_at, (epoch_us(landed_at) - epoch_us(ts)) / 3600000000.0 AS delay_hours
FROM typed WHERE quoted AND p > 0 AND NOT isnan(p) AND ts IS NOT NULL AND (epoch_us(landed_at) - epoch_us(ts)) > 2 * 3600000000"""

HALTED_PERIODS_SQL = _TYPED_ROWS + """
, rows_ AS (
  SELECT symbol, ts, p, CASE WHEN p = 0 THEN 1 ELSE 0 END AS z,
         ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY ts, p) AS rn
  FROM typed WHERE quoted AND ts IS NOT NULL AND p IS NOT NULL AND NOT isnan(p) AND p >= 0),
runs AS (
  SELECT *, rn - SUM(z) OVER (PARTITION BY symbol ORDER BY ts, p ROWS UNBOUNDED PRECEDING) AS island FROM rows_)
SELECT symbol, MIN(ts) AS halt_start, MAX(ts) AS halt_end, COUNT(*) AS zero_ticks
FROM runs WHERE z = 1 GROUP BY symbol, island"""


PANEL_SUMMARY_ANSWERS_SQL = _over_processed(
    """ , req AS (SELECT DISTINCT * FROM panel_requests WHERE panel IN ('summary', 'price_range', 'current_price')),
m AS (
  SELECT q.request_id, p.timestamp, p.price
  FROM req q JOIN processed p ON p.symbol = q.symbol
  WHERE (q.range_start IS NULL AND q.range_end IS NULL)
     OR (p.timestamp IS NOT NULL AND (q.range_start IS NULL OR p.timestamp >= q.range_start)
                                 AND (q.range_end IS NULL OR p.timestamp <= q.range_end))),
agg AS (SELECT request_id, MAX(price) AS max_price, MIN(price) AS min_price FROM m GROUP BY request_id),
cur AS (SELECT request_id, price AS current_price FROM (
  SELECT request_id, price, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY timestamp DESC NULLS LAST, price DESC) AS rn FROM m)
  WHERE rn = 1)
SELECT q.request_id, a.max_price, a.min_price, c.current_price
FROM req q LEFT JOIN agg a ON q.request_id = a.request_id LEFT JOIN cur c ON q.request_id = c.request_id"""
)

AS_OF_PRICE_AT_REQUEST_SQL = _over_processed(
    """ , req AS (SELECT DISTINCT request_id, symbol, requested_at FROM panel_requests WHERE symbol IS NOT NULL),
m AS (
  SELECT q.request_id, p.timestamp, p.price,
         ROW_NUMBER() OVER (PARTITION BY q.request_id ORDER BY p.timestamp DESC, p.price DESC) AS rn
  FROM req q JOIN processed p ON p.symbol = q.symbol AND p.timestamp IS NOT NULL AND p.timestamp <= q.requested_at)
SELECT q.request_id, q.symbol, m.timestamp AS tick_timestamp, m.price
FROM req q LEFT JOIN m ON q.request_id = m.request_id AND m.rn = 1"""
)

PANEL_SERIES_ANSWERS_SQL = _over_processed(
    """ , req AS (SELECT DISTINCT * FROM panel_requests WHERE panel = 'series')
SELECT q.request_id, p.timestamp, p.price, p.moving_avg
FROM req q JOIN processed p ON p.symbol = q.symbol
WHERE (q.range_start IS NULL AND q.range_end IS NULL)
   OR (p.timestamp IS NOT NULL AND (q.range_start IS NULL OR p.timestamp >= q.range_start)
                               AND (q.range_end IS NULL OR p.timestamp <= q.range_end))"""
)

PROCESSED_SLICE_SQL = _over_processed(f" SELECT * FROM processed WHERE symbol = '{FLAGSHIP}' AND {_IN_RANGE}")

MOVING_AVERAGE_CROSSOVERS_SQL = _over_processed(
    f""" , steps AS (
  SELECT symbol, timestamp, price, moving_avg,
         LAG(CAST(price AS DOUBLE)) OVER ({_SERIES}) AS prev_price,
         LAG(moving_avg) OVER ({_SERIES}) AS prev_avg
  FROM processed)
SELECT symbol, timestamp, price, moving_avg,
       CASE WHEN prev_price <= prev_avg AND CAST(price AS DOUBLE) > moving_avg THEN 'up'
            WHEN prev_price >= prev_avg AND CAST(price AS DOUBLE) < moving_avg THEN 'down' END AS direction
FROM steps
WHERE (prev_price <= prev_avg AND CAST(price AS DOUBLE) > moving_avg)
   OR (prev_price >= prev_avg AND CAST(price AS DOUBLE) < moving_avg)"""
)

# Archived responses, one row per payload_id, with whether the body is one complete JSON array.
_PAYLOADS = """
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM ticker_payloads ORDER BY payload_id),
b AS (
  SELECT *, payload IS NOT NULL AND json_valid(payload) AS complete,
         payload IS NOT NULL AND json_valid(payload) AND json_type(TRY_CAST(payload AS JSON)) = 'ARRAY' AS is_array
  FROM p)
"""

_PRICE_OK = r"regexp_matches(json_extract_string(e, '$.price'), '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|[+-]?NaN)\s*$')"

PARSE_TICKER_PAYLOADS_SQL = _PAYLOADS + """
SELECT payload_id, captured_at, json_extract_string(e, '$.symbol') AS symbol, json_extract_string(e, '$.price') AS price
FROM (SELECT payload_id, captured_at, unnest(from_json(CAST(payload AS JSON), '["JSON"]')) AS e FROM b WHERE is_array)"""

PAYLOAD_ERROR_REPORT_SQL = _PAYLOADS + f"""
SELECT payload_id, captured_at, http_status,
       CASE WHEN payload IS NULL THEN 'null_body' WHEN is_array THEN 'array' WHEN complete THEN 'not_array' ELSE 'malformed' END AS state,
       CASE WHEN is_array THEN CAST(json_array_length(TRY_CAST(payload AS JSON)) AS INTEGER) END AS elements,
       CASE WHEN is_array THEN CAST(len(list_filter(from_json(TRY_CAST(payload AS JSON), '["JSON"]'),
                                                    lambda e: NOT COALESCE({_PRICE_OK}, false))) AS INTEGER) END AS bad_elements
FROM b"""

_CAPTURES = _PAYLOADS + """
, c AS (
  SELECT payload_id, captured_at, payload, strftime(timezone('UTC', captured_at), '%Y%m%dT%H%M') AS snapshot
  FROM b WHERE is_array AND json_array_length(payload) >= 1)
"""

SNAPSHOT_MINUTE_COLLISIONS_SQL = _CAPTURES + """
SELECT snapshot, COUNT(*) AS captures, arg_max(payload_id, (captured_at, payload_id)) AS kept_payload_id
FROM c GROUP BY snapshot HAVING COUNT(*) >= 2"""

LAND_TICKER_SNAPSHOTS_SQL = _CAPTURES + """
, w AS (SELECT snapshot, arg_max(payload_id, (captured_at, payload_id)) AS kept FROM c GROUP BY snapshot)
SELECT c.snapshot, json_extract_string(e, '$.symbol') AS symbol, json_extract_string(e, '$.price') AS price, c.captured_at AS timestamp
FROM (SELECT c.*, unnest(from_json(CAST(c.payload AS JSON), '["JSON"]')) AS e FROM c) c
JOIN w ON c.snapshot = w.snapshot AND c.payload_id = w.kept"""

_REQ_RANGE = """((q.range_start IS NULL AND q.range_end IS NULL)
     OR (p.timestamp IS NOT NULL AND (q.range_start IS NULL OR p.timestamp >= q.range_start)
                                 AND (q.range_end IS NULL OR p.timestamp <= q.range_end)))"""

PANEL_VARIATION_ANSWERS_SQL = _over_processed(
    f""" , req AS (SELECT DISTINCT * FROM panel_requests WHERE panel = 'variation'),
m AS (
  SELECT q.request_id, p.price, p.price_change_pct,
         ROW_NUMBER() OVER (PARTITION BY q.request_id ORDER BY p.timestamp ASC NULLS FIRST, p.price ASC) AS first_rn,
         ROW_NUMBER() OVER (PARTITION BY q.request_id ORDER BY p.timestamp DESC NULLS LAST, p.price DESC,
                            (CASE WHEN p.previous_price = p.price THEN 1 ELSE 0 END) DESC) AS last_rn,
         COUNT(*) OVER (PARTITION BY q.request_id) AS n
  FROM req q JOIN processed p ON p.symbol = q.symbol WHERE {_REQ_RANGE}),
a AS (
  SELECT l.request_id, l.price_change_pct AS last_change_pct,
         CASE WHEN l.n = 1 THEN 0.0
              ELSE (CAST(l.price AS DOUBLE) - CAST(f.price AS DOUBLE)) / CAST(f.price AS DOUBLE) * 100 END AS period_change_pct
  FROM m l JOIN m f ON l.request_id = f.request_id AND f.first_rn = 1 WHERE l.last_rn = 1)
SELECT q.request_id, a.last_change_pct, a.period_change_pct FROM req q LEFT JOIN a ON q.request_id = a.request_id"""
)

PANEL_VOLATILITY_ANSWERS_SQL = _over_processed(
    f""" , req AS (SELECT DISTINCT * FROM panel_requests WHERE panel = 'volatility'),
v AS (
  SELECT q.request_id, p.symbol, {_stddev('p.price_change_pct')} AS volatility
  FROM req q JOIN processed p ON {_REQ_RANGE}
  GROUP BY q.request_id, p.symbol)
SELECT request_id, rank, symbol, volatility FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY volatility DESC NULLS LAST, symbol) AS INTEGER) AS rank FROM v)
WHERE rank <= 10"""
)

CORRELATION_TO_FLAGSHIP_SQL = _over_processed(
    f""" , candles AS (
  SELECT symbol, date_trunc('hour', timezone('UTC', timestamp)) AS hour_start,
         arg_max(price, (timestamp, price)) AS close
  FROM processed WHERE timestamp IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT symbol, hour_start, close,
         LAG(hour_start) OVER (PARTITION BY symbol ORDER BY hour_start) AS prev_hour,
         LAG(close) OVER (PARTITION BY symbol ORDER BY hour_start) AS prev_close
  FROM candles),
returns AS (
  SELECT symbol, hour_start, (CAST(close AS DOUBLE) - CAST(prev_close AS DOUBLE)) / CAST(prev_close AS DOUBLE) * 100 AS ret
  FROM steps WHERE epoch_us(prev_hour) = epoch_us(hour_start) - 3600000000),
finite AS (SELECT * FROM returns WHERE isfinite(ret)),
paired AS (
  SELECT s.symbol, s.ret AS x, f.ret AS y
  FROM finite s JOIN finite f ON f.symbol = '{FLAGSHIP}' AND f.hour_start = s.hour_start),
stats AS (
  SELECT symbol, COUNT(*) AS hours, CORR(x, y) AS c, VAR_SAMP(x) AS vx, VAR_SAMP(y) AS vy FROM paired GROUP BY symbol)
SELECT s.symbol, COALESCE(t.hours, 0) AS hours,
       CASE WHEN t.hours >= 3 AND t.vx > 0 AND t.vy > 0 THEN (CASE WHEN s.symbol = '{FLAGSHIP}' THEN 1.0 ELSE t.c END) END AS correlation
FROM (SELECT DISTINCT symbol FROM candles) s LEFT JOIN stats t ON s.symbol = t.symbol"""
)

SYMBOL_LISTING_CHANGES_SQL = _PAYLOADS + """
, caps AS (
  SELECT payload_id, captured_at, payload, ROW_NUMBER() OVER (ORDER BY captured_at, payload_id) AS n
  FROM b WHERE is_array AND json_array_length(TRY_CAST(payload AS JSON)) >= 1),
held AS (
  SELECT DISTINCT n, json_extract_string(e, '$.symbol') AS symbol
  FROM (SELECT n, unnest(from_json(TRY_CAST(payload AS JSON), '["JSON"]')) AS e FROM caps)
  WHERE json_extract_string(e, '$.symbol') IS NOT NULL),
listed AS (
  SELECT h.symbol, 'listed' AS event, h.n FROM held h
  WHERE h.n > 1 AND NOT EXISTS (SELECT 1 FROM held p WHERE p.n = h.n - 1 AND p.symbol = h.symbol)),
delisted AS (
  SELECT p.symbol, 'delisted' AS event, p.n + 1 AS n FROM held p
  WHERE p.n < (SELECT MAX(n) FROM caps)
    AND NOT EXISTS (SELECT 1 FROM held h WHERE h.n = p.n + 1 AND h.symbol = p.symbol))
SELECT x.symbol, x.event, c.captured_at, c.payload_id
FROM (SELECT * FROM listed UNION ALL SELECT * FROM delisted) x JOIN caps c ON c.n = x.n"""

LATEST_PRICES_SQL = _over_clean(
    """ , ranked AS (
  SELECT symbol, timestamp, price,
         ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY timestamp DESC NULLS LAST, price DESC) AS rn
  FROM clean)
SELECT symbol, timestamp, price FROM ranked WHERE rn = 1"""
)

# Valid timed ticks kept by the 7-day lateness rule: a tick is dropped when its
# time is more than 7 days before the newest tick time of the files that arrived
# before its file, files arriving in (landed_at, source_file) order.
_KEPT_BY_LATENESS = _TYPED_ROWS + """
, ticks AS (
  SELECT source_file, landed_at, symbol, ts AS timestamp, p AS price
  FROM typed WHERE quoted AND p > 0 AND NOT isnan(p) AND ts IS NOT NULL),
files AS (
  SELECT source_file, MAX(MAX(timestamp)) OVER (ORDER BY MIN(landed_at), source_file
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM ticks GROUP BY source_file),
kept AS (
  SELECT t.symbol, t.timestamp, t.price FROM ticks t JOIN files f ON t.source_file = f.source_file
  WHERE f.prior IS NULL OR epoch_us(t.timestamp) >= epoch_us(f.prior) - 7 * 86400000000)
"""

STREAM_DEDUPE_TICKS_SQL = _KEPT_BY_LATENESS + "SELECT DISTINCT symbol, timestamp, price FROM kept"

STREAM_HOURLY_CANDLES_SQL = _KEPT_BY_LATENESS + """
SELECT symbol, date_trunc('hour', timezone('UTC', timestamp)) AS hour_start,
       arg_min(price, (timestamp, price)) AS open, MAX(price) AS high, MIN(price) AS low,
       arg_max(price, (timestamp, price)) AS close, COUNT(*) AS ticks
FROM kept GROUP BY ALL"""

REFERENCE_SQL = {
    "clean_ticks": CLEAN_TICKS_SQL,
    "hourly_price_etl": PROCESSED_ROWS_SQL,
    "raw_record_counts": RAW_RECORD_COUNTS_SQL,
    "symbol_stats_all": _over_processed(SYMBOL_STATS_SQL_BODY),
    "daily_ohlc": _over_processed(DAILY_OHLC_SQL_BODY),
    "top_avg_price_report": TOP_AVG_PRICE_REPORT_SQL,
    "volatility_by_symbol": VOLATILITY_BY_SYMBOL_SQL,
    "dashboard_volatility_top10": DASHBOARD_VOLATILITY_TOP10_SQL,
    "price_range": PRICE_RANGE_SQL,
    "latest_price_by_symbol": LATEST_PRICE_BY_SYMBOL_SQL,
    "retry_failed_run": RETRY_FAILED_RUN_SQL,
    "withdraw_landed_files": WITHDRAW_LANDED_FILES_SQL,
    "dashboard_symbol_summary": DASHBOARD_SYMBOL_SUMMARY_SQL,
    "dashboard_symbol_list": DASHBOARD_SYMBOL_LIST_SQL,
    "dashboard_price_series": DASHBOARD_PRICE_SERIES_SQL,
    "dashboard_variation": DASHBOARD_VARIATION_SQL,
    "price_alerts": PRICE_ALERTS_SQL,
    "hourly_candles": HOURLY_CANDLES_SQL,
    "minute_candles": MINUTE_CANDLES_SQL,
    "daily_symbol_stats": DAILY_SYMBOL_STATS_SQL,
    "daily_top_movers": DAILY_TOP_MOVERS_SQL,
    "daily_top_volatile": DAILY_TOP_VOLATILE_SQL,
    "intraday_hour_profile": INTRADAY_HOUR_PROFILE_SQL,
    "rolling_volatility_24": ROLLING_VOLATILITY_24_SQL,
    "rolling_24h_change": ROLLING_24H_CHANGE_SQL,
    "max_drawdown": MAX_DRAWDOWN_SQL,
    "series_gaps": SERIES_GAPS_SQL,
    "symbol_lifecycle": SYMBOL_LIFECYCLE_SQL,
    "stale_symbols": STALE_SYMBOLS_SQL,
    "dedupe_ticks": DEDUPE_TICKS_SQL,
    "natural_key_conflicts": NATURAL_KEY_CONFLICTS_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "raw_file_quality": RAW_FILE_QUALITY_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "halted_periods": HALTED_PERIODS_SQL,
    "panel_summary_answers": PANEL_SUMMARY_ANSWERS_SQL,
    "as_of_price_at_request": AS_OF_PRICE_AT_REQUEST_SQL,
    "panel_series_answers": PANEL_SERIES_ANSWERS_SQL,
    "processed_slice": PROCESSED_SLICE_SQL,
    "moving_average_crossovers": MOVING_AVERAGE_CROSSOVERS_SQL,
    "parse_ticker_payloads": PARSE_TICKER_PAYLOADS_SQL,
    "payload_error_report": PAYLOAD_ERROR_REPORT_SQL,
    "snapshot_minute_collisions": SNAPSHOT_MINUTE_COLLISIONS_SQL,
    "land_ticker_snapshots": LAND_TICKER_SNAPSHOTS_SQL,
    "panel_variation_answers": PANEL_VARIATION_ANSWERS_SQL,
    "panel_volatility_answers": PANEL_VOLATILITY_ANSWERS_SQL,
    "correlation_to_flagship": CORRELATION_TO_FLAGSHIP_SQL,
    "symbol_listing_changes": SYMBOL_LISTING_CHANGES_SQL,
    "upsert_latest_prices": LATEST_PRICES_SQL,
    "stream_latest_prices": LATEST_PRICES_SQL,
    "stream_clean_ticks": CLEAN_TICKS_SQL,
    "stream_file_row_counts": RAW_RECORD_COUNTS_SQL,
    "stream_payload_landing": LAND_TICKER_SNAPSHOTS_SQL,
    "stream_quarantine_rows": QUARANTINE_BAD_ROWS_SQL,
    "stream_dedupe_ticks": STREAM_DEDUPE_TICKS_SQL,
    "stream_hourly_candles": STREAM_HOURLY_CANDLES_SQL,
}
