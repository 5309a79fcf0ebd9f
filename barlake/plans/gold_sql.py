"""SQL of the expected results of the gold jobs, for DuckDB over the same tables.

Each constant states what its job returns in plain SQL over views named
after the tables (``gold_changes``, ``bar_corrections``). Tests compare the
jobs with these.
"""

# The gold rows present at a version: net copies per row, then one output row per copy.
_SIGNED_COPIES = """
  SELECT name, "timestamp", max_range, volume_sum, delta_total_percents,
         SUM(CASE WHEN change_type IN ('insert', 'update_postimage') THEN 1
                  WHEN change_type IN ('delete', 'update_preimage') THEN -1 ELSE 0 END) AS copies
  FROM gold_changes WHERE version <= {version}
  GROUP BY ALL
"""


def rows_at_version(version: str) -> str:
    """SQL for the gold rows present at ``version`` (an SQL expression)."""
    return f"""
SELECT name, "timestamp", max_range, volume_sum, delta_total_percents
FROM (SELECT *, unnest(range(CAST(copies AS BIGINT))) AS copy_no FROM ({_SIGNED_COPIES.format(version=version)}) WHERE copies > 0)
"""


LATEST = "(SELECT max(version) FROM gold_changes)"
GOLD_LATEST_STATE = rows_at_version(LATEST)
GOLD_AT_VERSION_73 = rows_at_version("73")

ROWS_ABOVE_2 = f"SELECT * FROM ({GOLD_LATEST_STATE}) WHERE delta_total_percents > 2"
ROWS_ABOVE_2_AT_VERSION_73 = f"SELECT * FROM ({GOLD_AT_VERSION_73}) WHERE delta_total_percents > 2"
CHART_TICKER_SERIES = f"""
SELECT name, "timestamp", delta_total_percents FROM ({GOLD_LATEST_STATE})
WHERE name IN ('WYNN', 'BLL', 'IT', 'BA')
"""

_FIT_ROWS = """
SELECT name, "timestamp", delta_total_percents, epoch("timestamp") / 86400.0 AS x
FROM ({gold}) WHERE name IS NOT NULL AND "timestamp" IS NOT NULL
  AND delta_total_percents IS NOT NULL AND NOT isnan(delta_total_percents)
"""


def trend_of(gold: str) -> str:
    """SQL for the per-ticker least-squares fit over the rows of ``gold``."""
    return f"""
SELECT name,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(delta_total_percents, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(delta_total_percents, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_r2(delta_total_percents, x) END AS r2, count(*) AS n
FROM ({_FIT_ROWS.format(gold=gold)}) GROUP BY name
"""


def trend_points_of(gold: str, names: str | None = None) -> str:
    where = f"WHERE r.name IN ({names})" if names else ""
    return f"""
SELECT r.name, r."timestamp", r.delta_total_percents, f.intercept + f.slope * r.x AS fitted
FROM ({_FIT_ROWS.format(gold=gold)}) r JOIN ({trend_of(gold)}) f ON r.name = f.name {where}
"""


TICKER_TRENDS = trend_of(GOLD_LATEST_STATE)
TICKER_TREND_POINTS = trend_points_of(GOLD_LATEST_STATE)
CHART_TREND_POINTS = trend_points_of(GOLD_LATEST_STATE, "'WYNN', 'BLL', 'IT', 'BA'")
TICKER_TRENDS_AT_VERSION_73 = trend_of(GOLD_AT_VERSION_73)

VERSION_HISTORY = """
SELECT version, max(committed_at) AS committed_at, max(operation) AS operation,
       count(*) FILTER (WHERE change_type IN ('insert', 'update_postimage')) AS rows_inserted,
       count(*) FILTER (WHERE change_type IN ('delete', 'update_preimage')) AS rows_removed
FROM gold_changes GROUP BY version
"""
HISTORY_OF_VERSION_73 = f"SELECT * FROM ({VERSION_HISTORY}) WHERE version = 73"

_COUNTS_73_AND_LATEST = f"""
SELECT name, "timestamp", max_range, volume_sum, delta_total_percents,
       greatest(SUM(CASE WHEN version <= 73 THEN s ELSE 0 END), 0) AS old_n, greatest(SUM(s), 0) AS new_n
FROM (SELECT *, CASE WHEN change_type IN ('insert', 'update_postimage') THEN 1
                     WHEN change_type IN ('delete', 'update_preimage') THEN -1 ELSE 0 END AS s FROM gold_changes)
GROUP BY ALL
"""
CHANGES_SINCE_VERSION_73 = f"""
SELECT CASE WHEN new_n > old_n THEN 'added' ELSE 'removed' END AS change,
       name, "timestamp", max_range, volume_sum, delta_total_percents
FROM (SELECT *, unnest(range(CAST(abs(new_n - old_n) AS BIGINT))) AS copy_no FROM ({_COUNTS_73_AND_LATEST}) WHERE new_n <> old_n)
"""

GOLD_WITHOUT_OUTLIERS = f"""
SELECT * FROM ({GOLD_LATEST_STATE}) WHERE NOT coalesce(abs(delta_total_percents) > 2, false)
"""
BAND_AFTER_DELETE = f"SELECT * FROM ({GOLD_WITHOUT_OUTLIERS}) WHERE delta_total_percents > 1.7"

# Correction values cast under the merge's rules.
_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim({c}) AS DOUBLE) END"
_TS = """CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(trim("timestamp") AS TIMESTAMP)
              WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(TRY_CAST(trim("timestamp") AS DATE) AS TIMESTAMP) END"""


def typed_upload(upload_no: int) -> str:
    return f"""
SELECT name, {_TS} AS "timestamp", {_NUM.format(c="max_range")} AS max_range,
       {_NUM.format(c="volume_sum")} AS volume_sum, {_NUM.format(c="delta_total_percents")} AS delta_total_percents
FROM bar_corrections WHERE upload_no = {upload_no}
"""


def merged_by_name(target: str, source: str) -> str:
    """SQL for the table after upserting ``source`` into ``target`` keyed on name."""
    return f"""
WITH t AS ({target}), s AS ({source})
SELECT t.name, t."timestamp", t.max_range, t.volume_sum,
       CASE WHEN s.name IS NOT NULL THEN s.delta_total_percents ELSE t.delta_total_percents END AS delta_total_percents
FROM t LEFT JOIN s ON t.name = s.name
UNION ALL
SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.name = s.name)
"""


def merged_by_day(target: str, source: str) -> str:
    """SQL for the table after upserting ``source`` into ``target`` keyed on name and day."""
    return f"""
WITH t AS ({target}), s AS ({source})
SELECT t.name, t."timestamp", t.max_range, t.volume_sum,
       CASE WHEN s.name IS NOT NULL THEN s.delta_total_percents ELSE t.delta_total_percents END AS delta_total_percents
FROM t LEFT JOIN s ON t.name = s.name AND t."timestamp" = s."timestamp"
UNION ALL
SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.name = s.name AND t."timestamp" = s."timestamp")
"""


GOLD_AFTER_MERGING_UPLOAD_1 = merged_by_name(GOLD_LATEST_STATE, typed_upload(1))
GOLD_AFTER_MERGING_UPLOAD_1_BY_DAY = merged_by_day(GOLD_LATEST_STATE, typed_upload(1))
GOLD_AFTER_DELETE_THEN_UPLOAD_1 = merged_by_name(GOLD_WITHOUT_OUTLIERS, typed_upload(1))

_BAD = """(CASE WHEN {c} IS NOT NULL AND NOT regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN 1 ELSE 0 END)"""
_BAD_TS = """(CASE WHEN "timestamp" IS NOT NULL AND NOT (
                 (regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND TRY_CAST(trim("timestamp") AS TIMESTAMP) IS NOT NULL)
              OR (regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND TRY_CAST(trim("timestamp") AS DATE) IS NOT NULL)) THEN 1 ELSE 0 END)"""
UPLOAD_CHECKS = f"""
WITH names AS (SELECT DISTINCT name FROM ({GOLD_LATEST_STATE}) WHERE name IS NOT NULL),
rep AS (
  SELECT upload_no, sum(c) AS repeated_names FROM (
    SELECT upload_no, name, count(*) AS c FROM bar_corrections WHERE name IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
  WHERE name IN (SELECT name FROM names) GROUP BY upload_no),
per AS (
  SELECT upload_no, count(*) AS rows,
         sum({_BAD_TS} + {_BAD.format(c="max_range")} + {_BAD.format(c="volume_sum")}
             + {_BAD.format(c="delta_total_percents")}) AS bad_values
  FROM bar_corrections GROUP BY upload_no)
SELECT per.upload_no, per.rows, CAST(per.bad_values AS BIGINT) AS bad_values,
       CAST(coalesce(rep.repeated_names, 0) AS BIGINT) AS repeated_names, coalesce(rep.repeated_names, 0) = 0 AS accepted
FROM per LEFT JOIN rep USING (upload_no)
"""

# Names that occur twice in upload 1 and in current gold: the merge of upload 1 fails.
UPLOAD_1_CONFLICTS = f"""
SELECT name FROM bar_corrections WHERE upload_no = 1 AND name IS NOT NULL
  AND name IN (SELECT name FROM ({GOLD_LATEST_STATE}))
GROUP BY name HAVING count(*) >= 2
"""
UPLOAD_1_DAY_CONFLICTS = f"""
SELECT s.name, s."timestamp" FROM ({typed_upload(1)}) s
WHERE s.name IS NOT NULL AND s."timestamp" IS NOT NULL
  AND EXISTS (SELECT 1 FROM ({GOLD_LATEST_STATE}) t WHERE t.name = s.name AND t."timestamp" = s."timestamp")
GROUP BY s.name, s."timestamp" HAVING count(*) >= 2
"""
UPLOAD_1_CONFLICTS_AFTER_DELETE = f"""
SELECT name FROM bar_corrections WHERE upload_no = 1 AND name IS NOT NULL
  AND name IN (SELECT name FROM ({GOLD_WITHOUT_OUTLIERS}))
GROUP BY name HAVING count(*) >= 2
"""

APPENDED_ROWS = """
SELECT version, name, "timestamp", max_range, volume_sum, delta_total_percents
FROM gold_changes WHERE operation = 'APPEND' AND change_type = 'insert'
"""

GOLD_WITH_EDITS_SINCE_73_UNDONE = f"""
SELECT * FROM ({GOLD_AT_VERSION_73}) UNION ALL
SELECT name, "timestamp", max_range, volume_sum, delta_total_percents FROM gold_changes
WHERE version > 73 AND operation = 'APPEND' AND change_type = 'insert'
"""

LOG_FROM_VERSION_73 = f"""
SELECT 73 AS version, c.committed_at, c.operation, 'insert' AS change_type, g.*
FROM ({GOLD_AT_VERSION_73}) g, (SELECT committed_at, operation FROM gold_changes WHERE version <= 73
                                ORDER BY version DESC, committed_at DESC LIMIT 1) c
UNION ALL
SELECT version, committed_at, operation, change_type, name, "timestamp", max_range, volume_sum, delta_total_percents
FROM gold_changes WHERE version > 73
"""

# The fit of every ticker at each version that touched it, over the signed change rows up to there.
TREND_REVISIONS = """
WITH c AS (SELECT version AS at, name, epoch("timestamp") / 86400.0 - 15000 AS x, delta_total_percents AS y,
                  CASE WHEN change_type IN ('insert', 'update_postimage') THEN 1 ELSE -1 END AS s
           FROM gold_changes WHERE "timestamp" IS NOT NULL AND NOT isnan(delta_total_percents)),
sums AS (SELECT t.version, t.name, coalesce(sum(s), 0) AS n, sum(s * x) AS sx, sum(s * y) AS sy,
                sum(s * x * y) AS sxy, sum(s * x * x) AS sxx
         FROM (SELECT DISTINCT version, name FROM gold_changes WHERE name IS NOT NULL) t
         LEFT JOIN c ON c.name = t.name AND c.at <= t.version GROUP BY t.version, t.name),
fit AS (SELECT *, CASE WHEN n * sxx - sx * sx > 1e-6 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS slope FROM sums)
SELECT version, name, CAST(n AS BIGINT) AS n, slope, sy / n - slope * (sx / n + 15000) AS intercept FROM fit
"""

ROW_LIFETIMES = """
WITH steps AS (SELECT name, "timestamp", max_range, volume_sum, delta_total_percents, version,
                      sum(CASE WHEN change_type IN ('insert', 'update_postimage') THEN 1 ELSE -1 END) AS step
               FROM gold_changes GROUP BY ALL HAVING step != 0),
     held AS (SELECT *, greatest(sum(step) OVER w, 0) AS copies, lead(version) OVER w AS until_version
              FROM steps WINDOW w AS (PARTITION BY name, "timestamp", max_range, volume_sum, delta_total_percents ORDER BY version))
SELECT name, "timestamp", max_range, volume_sum, delta_total_percents, CAST(copies AS BIGINT) AS copies,
       version AS from_version, until_version
FROM held WHERE copies > 0
"""
