"""DuckDB reference SQL for the queries in :mod:`gridtide.plans.store`."""

from gridtide.plans.common_sql import ATTRIBUTES, STORE, WINDOWS, finite

_BY_TIME = "timewindow, city_id, lat, lon, name, area, population, power"

WINDOW_UPSERT = f"WITH {STORE} SELECT {_BY_TIME}, batch_id FROM stored"

STATIC_ATTRIBUTES = f"""
WITH {STORE}
SELECT city_id, s.timewindow,
       (row_number() OVER (PARTITION BY city_id ORDER BY s.timewindow DESC))::INT AS position,
       l.name, l.lat, l.lon, l.population, l.area, s.power
FROM stored s JOIN last_writes l USING (city_id)
"""

RETENTION_COMPACTION = f"""
WITH {STORE}
SELECT w.timewindow, count(*) - count(s.write_id) AS superseded,
       count(s.write_id) - count(l.write_id) AS expired, count(l.write_id) AS retained,
       coalesce(sum({finite("l.power")}), 0) AS retained_power
FROM writes w
LEFT JOIN stored s ON s.write_id = w.write_id
LEFT JOIN live l ON l.write_id = w.write_id
GROUP BY 1
"""

WINDOW_BACKFILL_MERGE = f"""
WITH {STORE}, {WINDOWS},
filled AS (SELECT {_BY_TIME} FROM windows JOIN cities USING (city_id))
SELECT filled.*, CASE WHEN write_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM filled LEFT JOIN stored USING (timewindow, city_id)
UNION ALL
SELECT {_BY_TIME}, 'kept' FROM stored ANTI JOIN filled USING (timewindow, city_id)
"""

STORE_MINUTE_ARCHIVE = f"""
WITH {STORE}
SELECT city_id, date_trunc('minute', timewindow - INTERVAL 1 MICROSECOND) AS minute_start,
       count(*) AS windows, max(power) AS peak_power,
       coalesce(sum(power) FILTER (second(timewindow) IN (15, 30, 45, 0)), 0) AS minute_power
FROM stored WHERE isfinite(power)
GROUP BY 1, 2
"""

LAYOUT_DISAGREEMENTS = f"WITH {STORE}" + "UNION ALL".join(f"""
    SELECT city_id, '{name}' AS attribute, count(*) AS windows,
           min(s.timewindow) AS first_window, max(s.timewindow) AS last_window
    FROM stored s JOIN last_writes l USING (city_id)
    WHERE s.{name} IS DISTINCT FROM l.{name}
    GROUP BY city_id
    """ for name in ATTRIBUTES.split(", "))

BATCH_COMMIT_AUDIT = f"""
WITH {STORE},
written AS (
    SELECT batch_id, count(*) AS n, count(DISTINCT (timewindow, city_id)) AS n_keys,
           max(timewindow) AS window_end
    FROM writes GROUP BY 1),
pointed AS (
    SELECT batch_id, last(timewindow ORDER BY pointer_id) AS pointer_window
    FROM pointers GROUP BY 1)
SELECT batch_id, coalesce(n, 0) AS writes, coalesce(n - n_keys, 0) AS repeated_writes,
       window_end, pointer_window,
       CASE WHEN n IS NULL THEN 'no_data' WHEN pointer_window IS NULL THEN 'no_pointer'
            WHEN window_end <> pointer_window THEN 'mismatch' ELSE 'committed' END AS status
FROM written FULL JOIN pointed USING (batch_id)
"""

STORE_GAPS = f"""
WITH {STORE},
steps AS (
    SELECT city_id, timewindow AS earlier,
           lead(timewindow) OVER (PARTITION BY city_id ORDER BY timewindow) AS later
    FROM stored),
holes AS (
    SELECT city_id, earlier,
           unnest(range(earlier + INTERVAL 1 SECOND, later, INTERVAL 1 SECOND)) AS missing
    FROM steps)
SELECT city_id, min(missing) AS first_missing, max(missing) AS last_missing,
       count(*) AS missing_windows,
       count(*) FILTER (missing NOT IN (SELECT timewindow FROM writes)) AS outage_windows
FROM holes GROUP BY city_id, earlier
"""

SNAPSHOT_CHANGES = f"""
WITH {STORE},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY timewindow) AS n FROM stored),
compared AS (
    SELECT coalesce(b.n, a.n + 1) AS n, coalesce(a.city_id, b.city_id) AS city_id,
           CASE WHEN a.n IS NULL THEN 'appeared' WHEN b.n IS NULL THEN 'vanished'
                WHEN a.power IS DISTINCT FROM b.power THEN 'changed' END AS change,
           a.power AS old_power, b.power AS new_power
    FROM numbered a FULL JOIN numbered b ON a.n + 1 = b.n AND a.city_id = b.city_id)
SELECT timewindow, city_id, change, old_power, new_power
FROM compared JOIN (SELECT DISTINCT n, timewindow FROM numbered) USING (n)
WHERE change IS NOT NULL
"""
