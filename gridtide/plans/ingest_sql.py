"""DuckDB reference SQL for the queries in :mod:`gridtide.plans.ingest`."""

from gridtide.plans.common_sql import (
    ATTRIBUTES,
    DELIVERIES,
    FILE_CITIES,
    MESSAGES,
    READINGS,
    finite,
)

CITY_MASTER_LOAD = f"WITH {FILE_CITIES} SELECT * FROM file_cities"

CITY_MASTER_RELOAD = f"""
WITH {FILE_CITIES}
SELECT f.*, CASE
    WHEN c.city_id IS NULL THEN 'inserted'
    WHEN (f.name, f.lat, f.lon, f.population, f.area)
        IS NOT DISTINCT FROM (c.name, c.lat, c.lon, c.population, c.area) THEN 'unchanged'
    ELSE 'updated' END AS action
FROM file_cities f LEFT JOIN cities c ON f.city_id = c.city_id
UNION ALL
SELECT city_id, {ATTRIBUTES}, 'kept' FROM cities ANTI JOIN file_cities USING (city_id)
"""

READINGS_ENRICH = f"""
WITH {DELIVERIES}
SELECT d.*, c.city_id IS NOT NULL AS known, {ATTRIBUTES}
FROM deliveries d LEFT JOIN cities c ON d.city_id = c.city_id
"""

READINGS_REPAIR = f"""
WITH {DELIVERIES},
firsts AS (
    SELECT *, {finite("power_diff")} AS value FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrived_at) = 1),
repaired AS (
    SELECT *, CASE WHEN value IS NULL THEN
        list_avg([lag(value IGNORE NULLS) OVER city, lead(value IGNORE NULLS) OVER city])
    END AS estimate
    FROM firsts WHERE ts IS NOT NULL AND city_id IS NOT NULL
    WINDOW city AS (PARTITION BY city_id ORDER BY ts, seq))
SELECT city_id, time_bucket(INTERVAL 15 MINUTE, ts) AS period_start,
       count(value) AS measured, count(estimate) AS estimated,
       count(*) - count(value) - count(estimate) AS unresolved,
       coalesce(sum(value), 0) AS measured_power, coalesce(sum(estimate), 0) AS estimated_power
FROM repaired GROUP BY ALL
"""

MESSAGES_DECODE = f"""
WITH {MESSAGES}
SELECT d.msg_offset, d.msg_time, d.status, m.* EXCLUDE (msg_offset, msg_time)
FROM decoded d LEFT JOIN messages m ON d.msg_offset = m.msg_offset
"""

CUMULATIVE_POPULATION = """
SELECT city_id, (sum(population) OVER by_id - population)::BIGINT AS lo,
       (sum(population) OVER by_id)::BIGINT AS hi,
       (sum(population) OVER ())::BIGINT AS total_population
FROM cities WHERE population > 0
WINDOW by_id AS (ORDER BY city_id)
"""

WEIGHTED_CITY_SAMPLE = f"""
WITH intervals AS ({CUMULATIVE_POPULATION}),
draws AS (
    SELECT draw_id, ('0x' || md5('42:' || draw_id)[:8])::BIGINT / 4294967296::DOUBLE AS u,
           u * total AS target
    FROM (SELECT unnest(range(10 * count(*))) AS draw_id, max(hi) AS total FROM intervals))
SELECT draw_id, u, city_id, (hi - lo)::INT AS population
FROM draws ASOF JOIN intervals ON target <= hi
"""

FEED_QUALITY_REPORT = f"""
WITH {DELIVERIES}
SELECT date_trunc('minute', arrived_at) AS minute_start, count(*) AS deliveries,
       count(*) FILTER (ts IS NULL) AS no_time,
       count(*) FILTER (city_id IS NULL) AS no_city,
       count(city_id) FILTER (city_id NOT IN (SELECT city_id FROM cities)) AS unknown_city,
       count(*) FILTER (isfinite(power_diff) IS NOT TRUE) AS bad_power,
       count(*) FILTER (isfinite(power_diff) AND power_diff < 0) AS negative_power,
       count(*) FILTER (arrived_at > ts + INTERVAL 15 SECOND) AS late,
       count(*) FILTER (arrived_at < ts) AS early,
       count(*) FILTER (delivery > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY arrived_at) AS delivery
      FROM deliveries)
GROUP BY 1
"""

CITY_TRAFFIC_VS_POPULATION = f"""
WITH {READINGS},
traffic AS (
    SELECT coalesce(c.city_id, r.city_id) AS city_id, c.city_id IS NOT NULL AS known,
           coalesce(n, 0) AS n, CASE WHEN population > 0 THEN population END AS people
    FROM cities c FULL JOIN (SELECT city_id, count(*) AS n FROM readings GROUP BY 1) r
        ON c.city_id = r.city_id)
SELECT city_id,
       CASE WHEN NOT known THEN 'unknown' WHEN n = 0 THEN 'silent' ELSE 'reporting' END AS status,
       n AS readings,
       people * (SELECT sum(n) / sum(people) FROM traffic WHERE people > 0) AS expected_readings
FROM traffic
"""

CITY_ATTRIBUTE_HISTORY = f"""
WITH {MESSAGES},
marked AS (
    SELECT *, struct_pack({ATTRIBUTES}) IS DISTINCT FROM lag(struct_pack({ATTRIBUTES}))
        OVER (PARTITION BY city_id ORDER BY msg_time, msg_offset) AS changed
    FROM messages),
numbered AS (
    SELECT *, (count_if(changed)
        OVER (PARTITION BY city_id ORDER BY msg_time, msg_offset))::INT AS version
    FROM marked)
SELECT city_id, version, min(msg_time) AS valid_from,
       lead(min(msg_time)) OVER (PARTITION BY city_id ORDER BY version) AS valid_to,
       {ATTRIBUTES}, count(*) AS messages
FROM numbered GROUP BY city_id, version, {ATTRIBUTES}
"""

MESSAGE_MASTER_DRIFT = f"WITH {MESSAGES}" + "UNION ALL".join(f"""
    SELECT city_id, '{name}' AS attribute, count(*) AS messages,
           count(DISTINCT m.{name}) AS variants,
           min(msg_time) AS first_seen, max(msg_time) AS last_seen
    FROM messages m JOIN cities c USING (city_id)
    WHERE m.{name} IS NOT NULL AND m.{name} IS DISTINCT FROM c.{name}
    GROUP BY city_id
    """ for name in ATTRIBUTES.split(", "))

# Reference data for validating the publishing and approximate queries.

PUBLISHED_READINGS = f"""
WITH {DELIVERIES}
SELECT arrived_at AS msg_time, false AS has_key, city_id, name, {finite("lat")} AS lat,
       {finite("lon")} AS lon, population, {finite("area")} AS area, power_diff
FROM deliveries JOIN cities USING (city_id) WHERE isfinite(power_diff)
"""

SORTED_DELAYS_PER_MINUTE = f"""
WITH {DELIVERIES}
SELECT date_trunc('minute', arrived_at), list_sort(list(epoch_us(arrived_at) - epoch_us(ts)))
FROM deliveries WHERE ts IS NOT NULL GROUP BY 1
"""

HOURLY_CITY_TRAFFIC = f"""
WITH {DELIVERIES}
SELECT *, (sum(readings) OVER (PARTITION BY hour_start))::BIGINT AS hour_readings
FROM (SELECT date_trunc('hour', arrived_at) AS hour_start, city_id, count(*) AS readings
      FROM deliveries WHERE city_id IS NOT NULL GROUP BY ALL)
"""
