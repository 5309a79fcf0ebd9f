"""SQL of the expected results of the jobs over bars, for DuckDB over the same tables.

Views are named after the tables (``daily_bars``, ``feed_files``,
``bar_corrections``). Tests compare the jobs with these.
"""


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


def repaired(bars: str) -> str:
    """SQL for silver: the ordered repair rules over the rows of ``bars``, widened to double."""
    return f"""
SELECT * EXCLUDE (open, high, low, close, volume),
       CAST(open1 AS DOUBLE) AS open, CAST(high1 AS DOUBLE) AS high,
       CAST(CASE WHEN {_missing("low")} THEN high1 ELSE low END AS DOUBLE) AS low,
       CAST(CASE WHEN {_missing("close")} THEN open1 ELSE close END AS DOUBLE) AS close,
       CAST(CASE WHEN {_missing("volume")} THEN 0 ELSE volume END AS DOUBLE) AS volume
FROM (SELECT *, CASE WHEN {_missing("open")} THEN close ELSE open END AS open1,
                CASE WHEN {_missing("high")} THEN low ELSE high END AS high1
      FROM ({bars}))
"""


def daily_gold(silver: str) -> str:
    """SQL for gold over the dated rows of ``silver``, per ticker and day."""
    return f"""
SELECT name, CAST(date AS TIMESTAMP) AS "timestamp", max(high - low) AS max_range, sum(volume) AS volume_sum,
       sum((open - close) / NULLIF(open, 0) * 100) AS delta_total_percents
FROM ({silver}) WHERE date IS NOT NULL GROUP BY name, date
"""


def before_newest_day(gold: str, silver: str) -> str:
    """SQL for the rows of ``gold`` on days before the newest date in ``silver``."""
    return f"""
SELECT * FROM ({gold}) WHERE "timestamp" < (SELECT CAST(max(date) AS TIMESTAMP) FROM ({silver}))
"""


SILVER = f"""
SELECT file_no, date, open, high, low, close, volume, name
FROM ({repaired("SELECT * FROM daily_bars")})
"""

MISSING_FLAGS = f"""
SELECT file_no, date, name,
       {_missing("open")} AS open_missing, {_missing("high")} AS high_missing, {_missing("low")} AS low_missing,
       {_missing("close")} AS close_missing, {_missing("volume")} AS volume_missing
FROM daily_bars
"""

GOLD_DAILY = daily_gold(SILVER)

_WITH_HORIZON = f"""
SELECT s.*, h.closed_before FROM ({SILVER}) s JOIN (
  SELECT file_no, max(newest) OVER (ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS closed_before
  FROM (SELECT f.file_no, max(b.date) AS newest FROM feed_files f LEFT JOIN daily_bars b ON b.file_no = f.file_no
        GROUP BY f.file_no)) h USING (file_no)
WHERE s.date IS NOT NULL
"""
LATE_ROWS = f"""
SELECT file_no, date, open, high, low, close, volume, name FROM ({_WITH_HORIZON})
WHERE date < closed_before
"""
_ACCEPTED_ROWS = f"""
SELECT file_no, date, open, high, low, close, volume, name FROM ({_WITH_HORIZON})
WHERE closed_before IS NULL OR date >= closed_before
"""
STREAMED_GOLD = before_newest_day(daily_gold(_ACCEPTED_ROWS), SILVER)
STREAMED_ALERTS = f"SELECT * FROM ({STREAMED_GOLD}) WHERE delta_total_percents > 2"
GOLD_BEFORE_NEWEST_DAY = before_newest_day(GOLD_DAILY, SILVER)

DAY_CHUNKS = """
WITH d AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS r
           FROM (SELECT DISTINCT date FROM daily_bars WHERE date IS NOT NULL)),
c AS (SELECT b.date, coalesce(CAST(d.r AS BIGINT), (SELECT count(*) FROM d)) AS chunk
      FROM daily_bars b LEFT JOIN d USING (date))
SELECT chunk, min(date) AS first_date, max(date) AS last_date, count(*) AS rows FROM c GROUP BY chunk
"""

CORRECTION_TEXT = """
SELECT upload_no, NULLIF(name, '') AS name, NULLIF("timestamp", '') AS "timestamp",
       NULLIF(max_range, '') AS max_range, NULLIF(volume_sum, '') AS volume_sum,
       NULLIF(delta_total_percents, '') AS delta_total_percents
FROM bar_corrections
"""

# Every ticker-day with late rows: its gold row as streamed and over all of its bars.
LATE_DAYS = f"""
SELECT n.name, n."timestamp", l.late_rows, s."timestamp" IS NULL AS inserted,
       s.max_range AS old_max_range, s.volume_sum AS old_volume_sum, s.delta_total_percents AS old_delta_total_percents,
       n.max_range, n.volume_sum, n.delta_total_percents
FROM (SELECT name, CAST(date AS TIMESTAMP) AS "timestamp", count(*) AS late_rows FROM ({LATE_ROWS}) GROUP BY name, date) l
JOIN ({GOLD_DAILY}) n ON n.name IS NOT DISTINCT FROM l.name AND n."timestamp" = l."timestamp"
LEFT JOIN ({STREAMED_GOLD}) s ON s.name IS NOT DISTINCT FROM l.name AND s."timestamp" = l."timestamp"
"""

SILVER_WITH_LANDING_TIME = f"""
SELECT s.*, CASE WHEN f.landed_at >= TIMESTAMP '2018-01-01' THEN f.landed_at END AS landed_at
FROM ({SILVER}) s JOIN feed_files f USING (file_no)
"""
