"""DuckDB reference SQL for the queries in :mod:`gridtide.plans.streams`."""

from gridtide.plans.common_sql import (
    ATTRIBUTES,
    DELIVERIES,
    FILE_CITIES,
    MESSAGES,
    READINGS,
    STORE,
    window_ends,
)

_MESSAGE_WINDOWS = f"""{MESSAGES},
windows AS (
    SELECT timewindow, city_id, lat, lon, name, area, population,
           sum(power_diff) OVER (PARTITION BY timewindow, city_id) AS power
    FROM (SELECT *, {window_ends("msg_time")} AS timewindow FROM messages)
    QUALIFY row_number() OVER (PARTITION BY timewindow, city_id ORDER BY msg_time, msg_offset) = 1)
"""

POWER_STREAM_JOB = f"""
WITH {_MESSAGE_WINDOWS}
SELECT *, timewindow = max(timewindow) OVER () AS is_latest FROM windows
"""

POWER_STREAM_RESTART = f"""
WITH {_MESSAGE_WINDOWS},
newest AS (
    SELECT city_id, {ATTRIBUTES} FROM windows
    QUALIFY timewindow = max(timewindow) OVER (PARTITION BY city_id))
SELECT city_id, timewindow, newest.* EXCLUDE (city_id), power
FROM windows JOIN newest USING (city_id)
"""

POWER_STREAM_POLLS = f"""
WITH {_MESSAGE_WINDOWS},
polls AS (
    SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, msg_time) + INTERVAL 5 MINUTE AS polled_at
    FROM messages),
seen AS (
    SELECT *, max(timewindow) OVER (PARTITION BY polled_at) AS pointer
    FROM polls JOIN windows ON timewindow <= polled_at
    QUALIFY row_number() OVER (PARTITION BY polled_at, city_id ORDER BY timewindow DESC) <= 60)
SELECT polled_at, city_id, pointer AS timewindow, arg_max(power, seen.timewindow) AS power,
       count(*) AS history_entries, sum(power) AS history_power
FROM seen GROUP BY polled_at, city_id, pointer HAVING max(seen.timewindow) = pointer
"""

POWER_STREAM_RETENTION = f"""
WITH {_MESSAGE_WINDOWS},
judged AS (SELECT *, timewindow > max(timewindow) OVER () - INTERVAL 1 HOUR AS kept FROM windows)
SELECT city_id, count(*) FILTER (kept) AS by_time_rows, count(*) FILTER (kept) AS by_city_rows,
       min(timewindow) FILTER (kept) AS oldest_window,
       coalesce(sum(power) FILTER (kept), 0) AS retained_power,
       coalesce(sum(power) FILTER (NOT kept), 0) AS expired_power
FROM judged GROUP BY ALL
"""

TOPIC_CONSUMER_CATCH_UP = """
WITH batched AS (
    SELECT *, (row_number() OVER (ORDER BY msg_offset) - 1) // ((count(*) OVER () + 3) // 4) + 1
        AS batch_no
    FROM topic_messages)
SELECT msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, md5(msg_value) AS value_md5,
       batch_no, CASE WHEN batch_no <= 2 THEN 1 ELSE 2 END AS run_no,
       count(*) OVER () - count(*) OVER (ORDER BY batch_no) AS lag
FROM batched
"""

STREAM_SLIDING_WINDOW = f"""
WITH {_MESSAGE_WINDOWS}
SELECT * FROM windows
"""

TOPIC_TO_LATEST_SNAPSHOT = f"""
WITH {_MESSAGE_WINDOWS}
SELECT epoch_ms(timewindow) AS timestamp_ms, city_id, {ATTRIBUTES}, power
FROM windows QUALIFY timewindow = max(timewindow) OVER ()
"""

MASTER_FILE_TO_HISTORIES = f"""
WITH {FILE_CITIES}, {DELIVERIES},
windows AS (
    SELECT city_id, timewindow, name, sum(power_diff) AS power
    FROM (SELECT *, {window_ends("arrived_at")} AS timewindow
          FROM deliveries JOIN file_cities USING (city_id) WHERE isfinite(power_diff))
    GROUP BY ALL)
SELECT city_id,
       (row_number() OVER (PARTITION BY city_id ORDER BY timewindow DESC))::INT AS position,
       timewindow, name, power
FROM windows WHERE timewindow > (SELECT max(timewindow) - INTERVAL 1 HOUR FROM windows)
QUALIFY position <= 60
"""

STREAM_EVENT_TIME_WINDOWS = f"""
WITH {READINGS}
SELECT timewindow, city_id, sum(power_diff) AS power, count(*) AS readings
FROM (SELECT *, {window_ends("ts")} AS timewindow FROM readings)
WHERE arrived_at < timewindow + INTERVAL 10 SECOND
GROUP BY ALL
"""

STREAM_READINGS_DEDUP = f"""
WITH {DELIVERIES}
SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrived_at) = 1
"""

STREAM_READINGS_ENRICH = f"""
WITH {DELIVERIES}
SELECT seq, ts, d.city_id, power_diff, c.city_id IS NOT NULL AS known, {ATTRIBUTES}
FROM deliveries d LEFT JOIN cities c ON d.city_id = c.city_id
"""

STREAM_CITY_TOTALS = f"""
WITH {READINGS}
SELECT city_id, count(*) AS readings, sum(power_diff) AS total_power, max(ts) AS last_ts,
       last(power_diff ORDER BY ts, seq, power_diff) AS last_power,
       max(ts) > (SELECT max(ts) - INTERVAL 15 SECOND FROM readings) AS active
FROM readings GROUP BY city_id
"""

STREAM_ACTIVITY_SESSIONS = f"""
WITH {READINGS},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY city_id ORDER BY ts) + INTERVAL 15 SECOND AS opens
    FROM readings),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city_id ORDER BY ts) AS session
    FROM marked)
SELECT city_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
       sum(power_diff) AS power
FROM numbered GROUP BY city_id, session
"""

STREAM_SILENCE_ALERTS = f"""
WITH {DELIVERIES}
SELECT city_id, arrived_at AS last_seen,
       lead(arrived_at) OVER (PARTITION BY city_id ORDER BY arrived_at) AS resumed_at
FROM deliveries WHERE city_id IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM deliveries))
    > last_seen + INTERVAL 300 SECOND
"""

STREAM_MINUTE_LEADERS = f"""
WITH {MESSAGES}
SELECT minute_start,
       (row_number() OVER (PARTITION BY minute_start ORDER BY power DESC, city_id))::INT
           AS position,
       city_id, power
FROM (SELECT date_trunc('minute', msg_time) AS minute_start, city_id, sum(power_diff) AS power
      FROM messages GROUP BY ALL)
QUALIFY position <= 10
"""

STREAM_COMMITTED_WINDOWS = f"""
WITH {STORE}
SELECT write_id, batch_id, w.timewindow, city_id, power, min(p.written_at) AS committed_at
FROM writes w JOIN pointers p USING (batch_id)
WHERE p.written_at BETWEEN w.written_at AND w.written_at + INTERVAL 60 SECOND
GROUP BY ALL
"""

# Expected contents of the jobs' side output tables.

LATE_READINGS = f"""
WITH {READINGS}
SELECT * FROM readings WHERE arrived_at >= date_trunc('second', ts) + INTERVAL 11 SECOND
"""

UNCOMMITTED_WRITES = f"""
SELECT write_id FROM window_writes EXCEPT SELECT write_id FROM ({STREAM_COMMITTED_WINDOWS})
"""
