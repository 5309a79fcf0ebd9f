"""SQL of the expected results of the reports, for DuckDB over the same tables."""

from barlake.plans.bars_sql import GOLD_DAILY, repaired

REPEATED_BARS = f"""
WITH bars AS (SELECT *, row_number() OVER (PARTITION BY name, date, open, high, low, close, volume) AS copy
              FROM daily_bars WHERE date IS NOT NULL)
SELECT name, date, count(*) AS bars, count(*) FILTER (copy > 1) AS repeats, count(*) FILTER (copy = 1) - 1 AS conflicts,
       coalesce(sum(volume) FILTER (copy > 1), 0) AS repeated_volume,
       coalesce(sum((open - close) / NULLIF(open, 0) * 100) FILTER (copy > 1), 0) AS repeated_move
FROM ({repaired("SELECT * FROM bars")}) GROUP BY name, date HAVING count(*) > 1
"""

FEED_FILE_DELAYS = """
WITH closing AS (SELECT f.file_no, max(b.date) AS closed_before
                 FROM feed_files f LEFT JOIN (SELECT DISTINCT file_no, date FROM daily_bars) b ON b.file_no <= f.file_no - 2
                 GROUP BY f.file_no)
SELECT c.file_no, count(b.date) AS bars, closed_before, count(*) FILTER (b.date < closed_before) AS late_bars,
       CAST(max(CASE WHEN b.date < closed_before THEN closed_before - b.date END) AS INTEGER) AS max_days_late
FROM closing c LEFT JOIN daily_bars b ON b.file_no = c.file_no GROUP BY c.file_no, closed_before
"""

MISSING_DAYS = """
WITH days AS (SELECT DISTINCT date FROM daily_bars WHERE date IS NOT NULL),
     spans AS (SELECT name, min(date) AS a, max(date) AS b FROM daily_bars WHERE name IS NOT NULL AND date IS NOT NULL GROUP BY name),
     expected AS (SELECT name, date, row_number() OVER (PARTITION BY name ORDER BY date) AS place FROM spans JOIN days ON date BETWEEN a AND b),
     missing AS (SELECT name, date, place - row_number() OVER (PARTITION BY name ORDER BY date) AS run
                 FROM expected WHERE NOT EXISTS (SELECT 1 FROM daily_bars d WHERE d.name = expected.name AND d.date = expected.date))
SELECT name, min(date) AS first_missing, max(date) AS last_missing, count(*) AS days FROM missing GROUP BY name, run
"""

MARKET_DAYS = f"""
SELECT "timestamp", count(*) AS tickers, count(*) FILTER (move > 2) AS fallen, count(*) FILTER (move < -2) AS risen,
       sum(volume_sum) AS volume, median(move) AS median_move
FROM (SELECT *, CASE WHEN NOT isnan(delta_total_percents) THEN delta_total_percents END AS move FROM ({GOLD_DAILY}))
GROUP BY "timestamp"
"""

MARKET_SENSITIVITY = f"""
WITH moves AS (SELECT name, "timestamp", delta_total_percents AS y FROM ({GOLD_DAILY})
               WHERE name IS NOT NULL AND delta_total_percents IS NOT NULL AND NOT isnan(delta_total_percents)),
     pairs AS (SELECT name, y, avg(y) OVER (PARTITION BY "timestamp") AS x FROM moves),
     sums AS (SELECT name, count(*) AS days, avg(x) AS mx, avg(y) AS my, covar_pop(x, y) AS xy,
                     CASE WHEN min(x) < max(x) THEN var_pop(x) END AS xx, CASE WHEN min(y) < max(y) THEN var_pop(y) END AS yy
              FROM pairs GROUP BY name)
SELECT name, days, xy / xx AS beta, my - xy / xx * mx AS alpha,
       CASE WHEN xx IS NOT NULL THEN coalesce(xy * xy / (xx * yy), 1) END AS r2 FROM sums
"""

LOG_GROWTH = """
WITH per_day AS (SELECT CAST(committed_at AS DATE) AS date, operation, count(DISTINCT version) AS versions,
                        count(*) FILTER (change_type IN ('insert', 'update_postimage')) AS rows_inserted,
                        count(*) FILTER (change_type IN ('delete', 'update_preimage')) AS rows_removed
                 FROM gold_changes GROUP BY ALL)
SELECT *, (SELECT count(*) FROM gold_changes c WHERE CAST(c.committed_at AS DATE) <= per_day.date) AS log_rows,
       (SELECT sum(rows_inserted - rows_removed) FROM per_day p WHERE p.date <= per_day.date) AS table_rows
FROM per_day
"""

TICKER_SPELLINGS = r"""
WITH s AS (SELECT name AS spelling, count(*) AS bars,
                  translate(upper(regexp_replace(name, '[\t-\r\x{85}\p{Z}\x{200B}-\x{200D}\x{2060}\x{FEFF}]', '', 'g')),
                            'АВЕКМНОРСТУХЅІЈΑΒΕΖΗΙΚΜΝΟΡΤΥΧ', 'ABEKMHOPCTYXSIJABEZHIKMNOPTYX') AS ticker
           FROM daily_bars WHERE name IS NOT NULL GROUP BY name)
SELECT ticker, spelling, bars FROM s WHERE ticker IN (SELECT ticker FROM s GROUP BY ticker HAVING count(*) > 1)
"""
