"""DuckDB reference SQL for the training data used in :mod:`gridtide.plans.models`."""

from gridtide.plans.common_sql import READINGS, has_valid_coordinates

_CITY_POWER = f"""{READINGS},
city_power AS (
    SELECT * FROM cities
    LEFT JOIN (SELECT city_id, sum(power_diff) AS power FROM readings GROUP BY 1) USING (city_id))
"""

WEIGHTED_POSITIONS = f"""
WITH {_CITY_POWER}
SELECT city_id, power, radians(lat), radians(lon)
FROM city_power WHERE power > 0 AND {has_valid_coordinates("city_power")}
"""

CITY_SIZES = f"""
WITH {_CITY_POWER}
SELECT city_id, power, power > 0 IS TRUE AS trained, ln(population), ln(area)
FROM city_power WHERE population > 0 AND isfinite(area) AND area > 0
"""

LAST_FULL_PERIODS = f"""
WITH {READINGS},
placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS start,
           max(start) OVER () - INTERVAL 5 MINUTE AS period_start
    FROM readings)
SELECT city_id, period_start, coalesce(sum(power_diff) FILTER (start = period_start), 0) AS actual,
       coalesce(sum(power_diff) FILTER (start = period_start - INTERVAL 5 MINUTE), 0) AS previous
FROM placed GROUP BY 1, 2 HAVING min(start) < period_start
"""

LOAD_SHAPES = f"""
WITH {READINGS}
SELECT city_id, dense_rank() OVER (ORDER BY start) - 1 AS axis,
       power / sum(power) OVER (PARTITION BY city_id) AS share
FROM (SELECT city_id, time_bucket(INTERVAL 10 MINUTE, ts) AS start, sum(power_diff) AS power,
             count(*) AS readings
      FROM readings WHERE power_diff > 0 GROUP BY ALL)
QUALIFY sum(readings) OVER (PARTITION BY city_id) >= 50
"""
