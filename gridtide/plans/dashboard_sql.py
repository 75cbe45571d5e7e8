"""DuckDB reference SQL for the queries in :mod:`gridtide.plans.dashboard`."""

from gridtide.plans.common_sql import (
    ATTRIBUTES,
    STORE,
    json_attributes,
    json_field,
    haversine_metres,
    has_valid_coordinates,
)

_TIME_FORMAT = "'%b %-d, %Y %-I:%M:%S %p'"
_IN_TIMESTAMP_RANGE = "BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')"
_RADIUS = "CASE WHEN isfinite(power) AND power >= 0 THEN 1500 * sqrt(power) END"

_RESPONSES = """responses AS (
    SELECT *, try_cast(body AS JSON) AS document, json_extract(document, '$.power[*]') AS items
    FROM dashboard_responses WHERE json_type(document, '$.power') = 'ARRAY')"""

_SNAPSHOTS = f"""{_RESPONSES},
snapshots AS (
    SELECT *, {json_field("document", "timestamp", "BIGINT")} AS timestamp_ms
    FROM responses WHERE url_path = '/api/recent' AND timestamp_ms IS NOT NULL),
entries AS (
    SELECT session_id, received_at, response_id, position::INT AS position, timestamp_ms,
           {json_field("item", "city.cityId", "BIGINT")} AS city_id,
           {json_attributes("item", "city.")}, {json_field("item", "power", "DOUBLE")} AS power
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position
          FROM snapshots))"""


def _format_two_decimals(expr: str, unit: str) -> str:
    hundredths = f"(try_cast({expr}::VARCHAR AS DECIMAL(34, 2)) * 100)::HUGEINT"
    return f"""CASE WHEN {hundredths} < 0 THEN '-' ELSE '' END
        || format('{{:,}}.{{:02d}} {unit}', abs({hundredths}) // 100, (abs({hundredths}) % 100)::INT)"""


DASHBOARD_REPLAY = f"""
WITH {_SNAPSHOTS},
markers AS (
    SELECT session_id, city_id,
           first(COLUMNS('^(lat|lon)$') ORDER BY received_at, response_id, position),
           last(COLUMNS('^(name|power|response_id)$') ORDER BY received_at, response_id, position)
    FROM entries WHERE city_id IS NOT NULL GROUP BY 1, 2),
endings AS (
    SELECT * FROM snapshots
    QUALIFY row_number() OVER (
        PARTITION BY session_id ORDER BY received_at DESC, response_id DESC) = 1)
SELECT session_id, city_id, lat, lon, name, power, {_RADIUS} AS radius_m,
       markers.response_id = endings.response_id AS visible,
       strftime(epoch_ms(CASE WHEN timestamp_ms {_IN_TIMESTAMP_RANGE} THEN timestamp_ms END),
                {_TIME_FORMAT}) AS updated_label
FROM markers JOIN endings USING (session_id)
"""

SNAPSHOT_DOCUMENTS_EXPLODE = f"""
WITH {_SNAPSHOTS} SELECT * EXCLUDE (session_id, received_at) FROM entries
"""

HISTORY_DOCUMENTS_EXPLODE = f"""
WITH {_RESPONSES},
points AS (
    SELECT received_at, response_id, position, city_id,
           {json_field("item", "timestamp", "BIGINT")} AS ms,
           {json_field("item", "power", "DOUBLE")} AS power
    FROM (SELECT *, {json_field("document", "city.cityId", "BIGINT")} AS city_id,
                 unnest(items) AS item, generate_subscripts(items, 1) AS position
          FROM responses WHERE starts_with(url_path, '/api/by-city/')))
SELECT city_id, epoch_ms(ms) AS timewindow,
       last(power ORDER BY received_at, response_id, position) AS power, count(*) AS sightings
FROM points WHERE city_id IS NOT NULL AND ms {_IN_TIMESTAMP_RANGE}
GROUP BY city_id, ms
"""

CITY_INFO_PANELS = f"""
WITH {STORE}
SELECT city_id, name, {_format_two_decimals("power", "kW")} AS power_label,
       format('{{:,}}', population) AS population_label,
       {_format_two_decimals("area", "km²")} AS area_label
FROM live WHERE timewindow = (FROM pointer)
"""

MAP_MARKERS = f"""
WITH {STORE}
SELECT timewindow, city_id, lat, lon, {_RADIUS} AS radius_m,
       strftime(timewindow, {_TIME_FORMAT}) AS time_label
FROM live WHERE {has_valid_coordinates("live")}
"""

MARKER_CLUSTERS = f"""
WITH RECURSIVE {STORE},
markers AS MATERIALIZED (
    SELECT city_id, lat, lon, power, {_RADIUS} AS radius FROM stored
    WHERE timewindow = (SELECT timewindow FROM last_pointer)
      AND {has_valid_coordinates("stored")} AND radius IS NOT NULL),
touching AS MATERIALIZED (
    SELECT a.city_id AS one, b.city_id AS other
    FROM markers a JOIN markers b ON {haversine_metres("a", "b")} <= a.radius + b.radius),
linked(origin, city_id) AS (
    SELECT city_id, city_id FROM markers
    UNION
    SELECT origin, other FROM linked JOIN touching ON one = city_id)
SELECT origin AS city_id, min(markers.city_id) AS cluster_id, count(*) AS cluster_size,
       sum(power) AS cluster_power
FROM linked JOIN markers USING (city_id) GROUP BY origin
"""

LAST_KNOWN_BY_CITY = f"""
WITH {STORE}
SELECT city_id, timewindow, {ATTRIBUTES}, power, timewindow = (FROM pointer) AS active
FROM live WHERE timewindow <= (FROM pointer)
QUALIFY timewindow = max(timewindow) OVER (PARTITION BY city_id)
"""

INACTIVE_CITIES = f"""
WITH {STORE}
SELECT city_id, max(timewindow) AS last_window,
       date_diff('second', max(timewindow), (FROM pointer)) AS idle_seconds,
       count(*) AS windows_seen
FROM live
WHERE timewindow < (FROM pointer)
  AND city_id NOT IN (SELECT city_id FROM live WHERE timewindow = (FROM pointer))
GROUP BY city_id
"""

DENSE_CITY_HISTORY = f"""
WITH {STORE},
slots AS (
    SELECT city_id,
           (SELECT timewindow FROM last_pointer) - to_seconds(unnest(range(60))) AS timewindow
    FROM last_writes)
SELECT city_id, timewindow, write_id IS NOT NULL AS present,
       CASE WHEN present THEN power ELSE 0 END AS power
FROM slots LEFT JOIN stored USING (city_id, timewindow)
WHERE timewindow IS NOT NULL
"""
