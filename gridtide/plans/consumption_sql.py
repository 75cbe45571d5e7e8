"""DuckDB reference SQL for the queries in :mod:`gridtide.plans.consumption`."""

from gridtide.plans.common_sql import (
    READINGS,
    WINDOWS,
    haversine_metres,
    has_valid_coordinates,
    window_ends,
)

WINDOWED_POWER = f"WITH {WINDOWS} SELECT * FROM windows"

GRID_TOTAL_POWER = f"""
WITH {READINGS},
totals AS (
    SELECT timewindow, sum(power_diff) AS power, count(*) AS readings,
           count(DISTINCT city_id) AS active_cities
    FROM (SELECT *, {window_ends("ts")} AS timewindow FROM readings) GROUP BY 1)
SELECT t.*, t.power - coalesce(earlier.power, 0) AS ramp
FROM totals t LEFT JOIN totals earlier ON earlier.timewindow = t.timewindow - INTERVAL 15 SECOND
"""

TOP_CITIES_PER_WINDOW = f"""
WITH {WINDOWS}
SELECT timewindow,
       (row_number() OVER (PARTITION BY timewindow ORDER BY power DESC, city_id))::INT AS position,
       city_id, name, power
FROM windows LEFT JOIN cities USING (city_id)
QUALIFY position <= 10
"""

CITY_PEAK_LOAD = f"""
WITH {WINDOWS},
grid_peak AS (SELECT timewindow FROM windows GROUP BY 1 ORDER BY sum(power) DESC, 1 LIMIT 1)
SELECT city_id, first(timewindow ORDER BY power DESC, timewindow) AS peak_window,
       max(power) AS peak_power, (FROM grid_peak) AS grid_peak_window,
       coalesce(sum(power) FILTER (timewindow = (FROM grid_peak)), 0) AS power_at_grid_peak
FROM windows GROUP BY city_id
"""

ARRIVAL_VS_EVENT_WINDOWS = f"""
WITH {WINDOWS},
arrivals AS (
    SELECT timewindow, city_id, sum(power_diff) AS arrived
    FROM (SELECT *, {window_ends("arrived_at")} AS timewindow FROM readings) GROUP BY ALL)
SELECT city_id, count(power) AS event_windows, count(arrived) AS arrival_windows,
       count(power + arrived) AS shared_windows, max(gap) AS max_error, sum(gap) AS total_error
FROM (SELECT *, abs(coalesce(power, 0) - coalesce(arrived, 0)) AS gap
      FROM windows FULL JOIN arrivals USING (timewindow, city_id))
GROUP BY city_id
"""

POWER_ROLLUP = f"""
WITH {READINGS}
SELECT grain, date_trunc(grain, ts) AS period_start, city_id, sum(power_diff) AS power,
       count(*) AS readings, max(power_diff) AS max_reading
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM readings)
GROUP BY grain, period_start, ROLLUP (city_id)
"""

PER_CAPITA_RANKING = f"""
WITH {READINGS}
SELECT hour_start, city_id, power, power / population AS per_person,
       CASE WHEN isfinite(area) AND area > 0 THEN power / area END AS per_km2,
       row_number() OVER (PARTITION BY hour_start ORDER BY per_person DESC, city_id) AS position
FROM (SELECT date_trunc('hour', ts) AS hour_start, city_id, sum(power_diff) AS power
      FROM readings GROUP BY ALL)
JOIN cities USING (city_id) WHERE population > 0
"""

RUNNING_CONSUMPTION = f"""
WITH {READINGS}
SELECT city_id, ts, sum(power_diff) AS increment,
       sum(sum(power_diff)) OVER (PARTITION BY city_id ORDER BY ts) AS running_total
FROM readings GROUP BY city_id, ts
"""

TRAILING_POWER_HORIZONS = f"""
WITH {READINGS}
SELECT DISTINCT city_id, timewindow,
       sum(power_diff) OVER (series RANGE INTERVAL 14 SECOND PRECEDING) AS power_15s,
       sum(power_diff) OVER (series RANGE INTERVAL 59 SECOND PRECEDING) AS power_60s,
       sum(power_diff) OVER (series RANGE INTERVAL 3599 SECOND PRECEDING) AS power_3600s
FROM (SELECT *, date_trunc('second', ts) + INTERVAL 1 SECOND AS timewindow FROM readings)
WINDOW series AS (PARTITION BY city_id ORDER BY timewindow)
"""

POWER_SPIKES = f"""
WITH {READINGS}
SELECT *, avg(power) OVER baseline AS baseline_mean, stddev_samp(power) OVER baseline AS baseline_sd
FROM (SELECT city_id, date_trunc('minute', ts) AS minute_start, sum(power_diff) AS power
      FROM readings GROUP BY ALL)
WINDOW baseline AS (PARTITION BY city_id ORDER BY minute_start
                    RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY count(*) OVER baseline >= 10 AND count(DISTINCT power) OVER baseline > 1
    AND power > baseline_mean + 3 * baseline_sd
"""

MAP_HEAT_CELLS = f"""
WITH {READINGS}
SELECT cell_size, floor(lat / cell_size)::INT AS cell_row, floor(lon / cell_size)::INT AS cell_col,
       date_trunc('minute', ts) AS minute_start, count(DISTINCT city_id) AS active_cities,
       sum(power_diff) AS power
FROM (SELECT *, unnest([0.25, 1, 4]::DOUBLE[]) AS cell_size
      FROM readings JOIN cities USING (city_id) WHERE {has_valid_coordinates("cities")})
GROUP BY ALL
"""

NEIGHBOURHOOD_POWER = f"""
WITH {READINGS},
sites AS MATERIALIZED (
    SELECT city_id, lat, lon, coalesce(sum(power_diff), 0) AS power
    FROM cities LEFT JOIN readings USING (city_id) WHERE {has_valid_coordinates("cities")} GROUP BY ALL)
SELECT a.city_id, a.power, count(b.city_id) AS neighbours,
       coalesce(sum(b.power), 0) AS neighbour_power,
       first(b.city_id ORDER BY b.power DESC, b.city_id) AS top_neighbour
FROM sites a LEFT JOIN sites b ON a.city_id <> b.city_id AND {haversine_metres("a", "b")} <= 25000
GROUP BY 1, 2
"""

# Exact reference data for validating the approximate queries and the weighted sample.

EXACT_ACTIVE_CITIES = f"""
WITH {READINGS}
SELECT timewindow, count(*) AS readings, count(DISTINCT city_id) AS active_cities
FROM (SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(1, 61))) AS timewindow
      FROM readings)
GROUP BY 1
"""

SORTED_WINDOW_POWERS = f"""
WITH {WINDOWS} SELECT city_id, list(power ORDER BY power) FROM windows GROUP BY 1
"""

POSITIVE_READINGS = f"""
WITH {READINGS} SELECT seq, ts, city_id, power_diff FROM readings WHERE power_diff > 0
"""
