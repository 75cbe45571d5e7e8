"""Shared CTEs and expression builders for the DuckDB reference queries.

The queries favour simplicity over performance, so that they verify the Spark code independently
instead of mirroring it. Input times are converted to timezone-naive UTC timestamps.
"""

ATTRIBUTES = "name, lat, lon, population, area"

DELIVERIES = """deliveries AS (
    SELECT seq, make_timestamp(epoch_us(ts)) AS ts, city_id, power_diff,
           make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM meter_readings)"""

READINGS = f"""{DELIVERIES},
readings AS (
    SELECT * FROM deliveries
    WHERE ts IS NOT NULL AND city_id IS NOT NULL AND isfinite(power_diff))"""

STORE = """writes AS (
    SELECT * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at,
                      make_timestamp(epoch_us(timewindow)) AS timewindow)
    FROM window_writes),
pointers AS (
    SELECT * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at,
                      make_timestamp(epoch_us(timewindow)) AS timewindow)
    FROM pointer_writes),
stored AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (PARTITION BY timewindow, city_id ORDER BY write_id DESC) = 1),
last_writes AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY write_id DESC) = 1),
cutoff AS (SELECT coalesce(max(written_at) - INTERVAL 1 HOUR, '-infinity') FROM writes),
live AS (SELECT * FROM stored WHERE written_at > (FROM cutoff)),
last_pointer AS (SELECT * FROM pointers ORDER BY pointer_id DESC LIMIT 1),
pointer AS (SELECT timewindow FROM last_pointer WHERE written_at > (FROM cutoff))"""

REQUESTS = """parsed_requests AS (
    SELECT request_id, make_timestamp(epoch_us(requested_at)) AS requested_at, url_path,
           try_cast(regexp_extract(url_path, '^/api/by-(timestamp|city)/([0-9]+)$', 2) AS BIGINT)
               AS number,
           CASE WHEN limit_text IS NULL THEN 60
                WHEN regexp_full_match(limit_text, '[0-9]+') THEN try_cast(limit_text AS INT)
           END AS row_limit
    FROM api_requests),
requests AS (
    SELECT *, CASE
        WHEN url_path IN ('/api/recent', '/api/most-recent-timestamp') THEN url_path[6:]
        WHEN number IS NOT NULL AND url_path LIKE '/api/by-timestamp/%' THEN 'by-timestamp'
        WHEN number IS NOT NULL AND row_limit > 0 THEN 'by-city'
        ELSE 'rejected' END AS route
    FROM parsed_requests)"""


def window_ends(time_col: str) -> str:
    """Return SQL that explodes ``time_col`` into the end times of the 15 windows containing it."""
    return f"date_trunc('second', {time_col}) + to_seconds(unnest(range(1, 16)))"


def finite(expr: str) -> str:
    """Return SQL that replaces non-finite values of ``expr`` with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def has_valid_coordinates(table: str) -> str:
    """Return a SQL predicate checking that the latitude and longitude in ``table`` are in range."""
    return f"abs({table}.lat) <= 90 AND abs({table}.lon) <= 180"


def haversine_metres(a: str, b: str) -> str:
    """Return SQL for the haversine distance in metres between rows of tables ``a`` and ``b``."""
    return f"""2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({a}.lat - {b}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
          * pow(sin(radians({a}.lon - {b}.lon) / 2), 2))))"""


def json_field(document: str, path: str, sql_type: str) -> str:
    """Return SQL that extracts a JSON path as ``sql_type``, or null on a type mismatch."""
    json_types = {"VARCHAR": "'VARCHAR'", "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'"}
    return f"""CASE WHEN json_type({document}, '$.{path}')
        IN ({json_types.get(sql_type, "'BIGINT', 'UBIGINT'")})
        THEN try_cast(json_extract_string({document}, '$.{path}') AS {sql_type}) END"""


def json_attributes(document: str, prefix: str = "") -> str:
    """Return a SQL select list that extracts the five city attributes from a JSON object."""
    sql_types = {"name": "VARCHAR", "population": "INT"}
    return ", ".join(
        f"{json_field(document, prefix + name, sql_types.get(name, 'DOUBLE'))} AS {name}"
        for name in ATTRIBUTES.split(", ")
    )


WINDOWS = f"""{READINGS},
windows AS (
    SELECT timewindow, city_id, sum(power_diff) AS power, count(*) AS readings
    FROM (SELECT *, {window_ends("ts")} AS timewindow FROM readings)
    GROUP BY ALL)"""

MESSAGES = f"""payloads AS (
    SELECT msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, msg_value,
           try_cast(try(decode(msg_value)) AS JSON) AS payload
    FROM topic_messages),
decoded AS (
    SELECT msg_offset, msg_time, {json_field("payload", "id", "BIGINT")} AS city_id,
           {json_attributes("payload")},
           {json_field("payload", "powerConsumptionDiff", "DOUBLE")} AS power_diff,
           CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN city_id IS NULL THEN 'bad_id'
                WHEN isfinite(power_diff) IS NOT TRUE THEN 'bad_power'
                ELSE 'ok' END AS status
    FROM payloads),
messages AS (SELECT * EXCLUDE (status) FROM decoded WHERE status = 'ok')"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

FILE_CITIES = f"""file_fields AS (
    SELECT line_no, [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)] AS f
    FROM city_file_lines
    WHERE regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD}){{5}}')),
file_cities AS (
    SELECT try_cast(f[1] AS BIGINT) AS city_id, f[5] AS name, try_cast(f[3] AS DOUBLE) AS lat,
           try_cast(f[4] AS DOUBLE) AS lon, try_cast(f[6] AS INT) AS population,
           try_cast(f[2] AS DOUBLE) AS area
    FROM file_fields
    WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND city_id IS NOT NULL
      AND (f[6] IS NULL OR regexp_full_match(f[6], '[+-]?[0-9]+') AND population IS NOT NULL)
      AND list_bool_and([
          x IS NULL
          OR regexp_full_match(x, '[0-9.eE+-]+') AND isfinite(try_cast(x AS DOUBLE)) IS TRUE
          FOR x IN f[2:4]])
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY line_no DESC) = 1)"""
