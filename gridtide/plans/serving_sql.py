"""DuckDB reference SQL for the queries in :mod:`gridtide.plans.serving`."""

from gridtide.plans.common_sql import ATTRIBUTES, REQUESTS, STORE, finite

_POINTER_MS = "coalesce(epoch_ms((FROM pointer)), 0)"

_REQUESTED_SNAPSHOTS = f"""
SELECT timestamp_ms,
       (count(city_id) OVER (PARTITION BY timestamp_ms ORDER BY city_id))::INT AS position,
       city_id, {ATTRIBUTES}, power
FROM asked LEFT JOIN live ON epoch_ms(timewindow) = timestamp_ms
"""

_CITY = f"""struct_pack(
    cityId := city_id, name, lat := {finite("lat")}, lon := {finite("lon")}, population,
    area := {finite("area")})"""

API_MOST_RECENT_TIMESTAMP = f"WITH {STORE} SELECT {_POINTER_MS} AS timestamp_ms"

API_RECENT = f"WITH {STORE}, asked AS (SELECT {_POINTER_MS} AS timestamp_ms) {_REQUESTED_SNAPSHOTS}"

API_BY_TIMESTAMP = f"""
WITH {STORE}, {REQUESTS},
asked AS (SELECT DISTINCT number AS timestamp_ms FROM requests WHERE route = 'by-timestamp')
{_REQUESTED_SNAPSHOTS}
"""

API_BY_CITY = f"""
WITH {STORE}, {REQUESTS},
asked AS (SELECT DISTINCT number AS city_id, row_limit FROM requests WHERE route = 'by-city'),
described AS (
    SELECT city_id, {ATTRIBUTES} FROM live
    QUALIFY write_id = max(write_id) OVER (PARTITION BY city_id))
SELECT city_id, row_limit,
       (count(timewindow) OVER (PARTITION BY city_id, row_limit ORDER BY timewindow DESC))::INT
           AS position,
       epoch_ms(timewindow) AS timestamp_ms, power, described.* EXCLUDE (city_id)
FROM asked LEFT JOIN live USING (city_id) LEFT JOIN described USING (city_id)
QUALIFY position <= row_limit
"""

READ_SERVICE_ANSWERS = f"""
WITH {STORE}, {REQUESTS},
timed AS (
    SELECT *, CASE WHEN route = 'by-timestamp' THEN number
                   WHEN route IN ('recent', 'most-recent-timestamp') THEN {_POINTER_MS}
              END AS timestamp_ms
    FROM requests),
answers AS (
    SELECT request_id, write_id, power FROM timed JOIN live ON epoch_ms(timewindow) = timestamp_ms
    WHERE route <> 'most-recent-timestamp'
    UNION ALL
    SELECT request_id, write_id, power FROM timed JOIN live ON city_id = number
    WHERE route = 'by-city'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY timewindow DESC) <= row_limit)
SELECT request_id, route, timestamp_ms,
       CASE WHEN route <> 'rejected' THEN count(write_id) END AS entries,
       CASE WHEN route <> 'rejected' THEN coalesce(sum({finite("power")}), 0) END AS total_power
FROM timed LEFT JOIN answers USING (request_id)
GROUP BY 1, 2, 3
"""

SNAPSHOT_DOCUMENTS_EXPORT = f"""
WITH {STORE}
SELECT epoch_ms(timewindow) AS timestamp,
       list(struct_pack(city := {_CITY}, power := {finite("power")}) ORDER BY city_id) AS power
FROM stored GROUP BY 1
"""

HISTORY_DOCUMENTS_EXPORT = f"""
WITH {STORE},
series AS (
    SELECT city_id, list(struct_pack("timestamp" := epoch_ms(timewindow),
                                     power := {finite("power")}) ORDER BY timewindow DESC) AS points
    FROM stored GROUP BY 1)
SELECT city_id, {_CITY} AS city, points[:60] AS power FROM last_writes JOIN series USING (city_id)
"""

HISTORY_AT_REQUEST_TIME = f"""
WITH {STORE}, {REQUESTS},
asked AS (SELECT *, number AS city_id FROM requests WHERE route = 'by-city'),
written AS (
    SELECT * FROM asked JOIN writes USING (city_id) WHERE written_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id, timewindow ORDER BY write_id DESC) = 1),
answers AS (
    SELECT request_id, timewindow, power FROM written
    WHERE written_at > requested_at - INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY timewindow DESC) <= row_limit)
SELECT request_id, city_id, count(timewindow) AS entries, max(timewindow) AS newest_window,
       min(timewindow) AS oldest_window, coalesce(sum({finite("power")}), 0) AS total_power
FROM asked LEFT JOIN answers USING (request_id)
GROUP BY 1, 2
"""

POLL_STALENESS = f"""
WITH {STORE}, {REQUESTS},
seen AS (
    SELECT request_id, requested_at,
           CASE WHEN written_at > requested_at - INTERVAL 1 HOUR THEN epoch_ms(timewindow) END AS ms
    FROM requests LEFT JOIN pointers ON written_at <= requested_at
    WHERE route IN ('recent', 'most-recent-timestamp')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pointer_id DESC) = 1)
SELECT request_id, coalesce(ms, 0) AS timestamp_ms,
       epoch_ms(date_trunc('millisecond', requested_at)) - ms AS age_ms
FROM seen
"""
