"""Generators for small edge-case tables. All data, including corrupted text, is synthetic.

The data is skewed, with one city accounting for a third of the rows. Timestamps are coarse-grained
so that ties and exact boundary values are common, and IDs are uncorrelated with time.
"""

import json
import math
import random

from tests.support import at, to_epoch_millis

HOT_CITY_ID = 7
NAMES = [
    "Altheim",
    "",
    " padded ",
    'Süd, "Ost"',
    "a\\b",
    "Süd",
    "町😀",
    "two\nlines",
    None,
]
NAMES += ["29 Palms", "true", '{"a":1}']
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]

EDGE_CASE_LINES = [
    "",
    "   ",
    "city_id,area,lat,lon,name,population",
    '1,12.5,50.5,8.25,"Süd, ""Ost""",125',
    "2,,,,,",
    '3,"1e2",+.5,-7.,"",+007',
    '4,1,2,3,"unclosed,5',
    '5,1,2,3,in"side,5',
    '6,1,2,3,"after"wards,5',
    "7,1,2,3, back\\slash\\,5",
    "8, 1,2,3,padded,5",
    "9,NaN,2,3,word,5",
    "10,1e999,2,3,overflow,5",
    "11,1,2,3,crowded,2147483648",
    "12,1,2,3,fraction,5.0",
    "13,1d,2,3,suffix,5",
    '14,"1,5",2,3,comma,5',
    "15,1,2,3,short",
    "16,1,2,3,long,5,",
    ",1,2,3,nameless,5",
    "9223372036854775808,1,2,3,huge,5",
    "-9223372036854775808,1,999,3,least,-1",
    '17,1,2,3,"' + 'x""' * 20_000 + '",5',
]

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"7",
    b'[{"id":1,"powerConsumptionDiff":1}]',
    b'{"id":1,"powerConsumptionDiff":1',
    b'{"id":1,"powerConsumptionDiff":1} trailing',
    b'{"id":1,"powerConsumptionDiff":1}]}',
    b'{"id":1,"powerConsumptionDiff":1},{"id":2}',
    b"{'id':1,'powerConsumptionDiff':1}",
    b'{"id":1,"name":"\xff","powerConsumptionDiff":1}',
    b'{"id":1,"name":"a\\q,"powerConsumptionDiff":1}',
    b'{"ID":1,"powerConsumptionDiff":1}',
    b'{"id":"1","powerConsumptionDiff":1}',
    b'{"id":1.5,"powerConsumptionDiff":1}',
    b'{"id":true,"powerConsumptionDiff":1}',
    b'{"id":9223372036854775808,"powerConsumptionDiff":1}',
    b'{"id":1,"powerConsumptionDiff":"1"}',
    b'{"id":1,"powerConsumptionDiff":"NaN"}',
    b'{"id":1,"powerConsumptionDiff":1e999}',
    b'{"id":1,"powerConsumptionDiff":[1]}',
    b'{"extra":{"id":2},"name":5,"lat":"NaN","lon":[1],"area":{},"id":1,"powerConsumptionDiff":2}',
    b'{"id":1,"name":{"a":1},"population":2147483648,"lat":true,"powerConsumptionDiff":25E-1}',
    b'{"id":1,"name":1e999,"powerConsumptionDiff":1}',
    b'{"id":1,"name":false,"powerConsumptionDiff":1}',
    b'\n{ "powerConsumptionDiff" : -1 , "name" : "S\\u00fcd" , "\\u0069d" : 2 , "lat" : 5e1 }\n',
]

EDGE_CASE_BODIES = [
    None,
    "",
    "Busy.",
    '{"timestamp":1,"power":[',
    '{"timestamp":"1","power":[]}',
    '{"timestamp":1,"power":{},"city":{"cityId":1}}',
    '{"timestamp":0,"power":[]}',
    '{"power":[]}',
    '{"timestamp":-5,"power":[{"city":{"cityId":1},"power":1e999}]}',
    '{"timestamp":253402300800000,"power":[{"city":{"cityId":2,"name":3},"power":"4"}]}',
    '{"power":[7,null,[],{"city":"x"},'
    '{"city":{"cityId":"1"}},{"city":{"cityId":1}}],"timestamp":9}',
    '{"city":{"cityId":1},"power":[{"timestamp":-1},{"timestamp":1.5},3,'
    '{"timestamp":0,"power":2}]}',
    '{"city":{"cityId":1},"power":[{"timestamp":0,"power":true},{"timestamp":253402300799999}]}',
    '{"city":[1],"power":[{"timestamp":5,"power":2}]}',
]

EDGE_CASE_PATHS = [
    None,
    "/",
    "/API/Recent",
    "/api/recent/",
    "/api/recent\n",
    "/api/by-city/7\n",
    "/api/by-city/7/",
    "/api/by-city/-7",
    "/api/by-city/٧",
    "/api/by-city/" + "0" * 30 + "7",
    "/api/by-city/9223372036854775808",
    "/api/by-timestamp/",
    "/api/by-timestamp/9223372036854775807",
]
LIMITS = [None] * 8 + [
    "1",
    "3",
    "015",
    "70",
    "2147483647",
    "2147483648",
    "0",
    "-5",
    "+5",
    "",
    " 5",
]


def generate_edge_case_tables(seed=0):
    """Return rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    cities = _generate_cities(rng)
    window_writes = _generate_window_writes(rng, cities)
    return {
        "cities": cities,
        "city_file_lines": _generate_city_file_lines(rng, cities),
        "meter_readings": _generate_meter_readings(rng),
        "topic_messages": _generate_topic_messages(rng, cities),
        "window_writes": window_writes,
        "pointer_writes": _generate_pointer_writes(rng, window_writes),
        "api_requests": _generate_api_requests(rng),
        "dashboard_responses": _generate_dashboard_responses(rng, cities),
    }


def _assign_ids(rng, rows):
    ids = rng.sample(range(10 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]


def _random_city_id(rng):
    return (
        HOT_CITY_ID if rng.random() < 1 / 3 else rng.choice([*range(1, 25), 999, 2**40])
    )


def _random_power(rng, odd=0.1):
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < odd
        else rng.randrange(1, 400) / 4
    )


def _random_second(rng):
    """Sample from three time ranges. The first spans midnight; the last is about an hour later."""
    return rng.choice([-70, 400, 3500]) + rng.randrange(130)


def _pick_city_attributes(rng, cities, city_id):
    if city_id <= len(cities) and rng.random() < 0.8:
        return cities[city_id - 1][1:]
    return rng.choice(cities[:4])[1:]


def _to_city_payload(attributes):
    fields = zip(("name", "lat", "lon", "population", "area"), attributes, strict=True)
    return {k: v for k, v in fields if not isinstance(v, float) or math.isfinite(v)}


def _generate_cities(rng):
    coordinates = [
        (10.0, 179.95),
        (10.0, -179.95),
        (90.0, 0.0),
        (89.9, 120.0),
        (-0.1, -0.1),
    ]
    coordinates += [(50.0, 8.0)] * 3 + [(999.0, 8.0), (None, 8.0), (math.nan, math.inf)]
    coordinates += [(50 + rng.random(), 8 + rng.random()) for _ in range(29)]
    populations = [None, 0, -1, 2**31 - 1, 2**31 - 1, 500, 500, 1_250_300, 77_000, 1]
    areas = [
        *EDGE_CASE_NUMBERS,
        1.005,
        0.125,
        -0.001,
        1234.5,
        77.1,
        999.995,
        12.0,
        3e15,
    ]
    return [
        (
            index + 1,
            rng.choice(NAMES),
            lat,
            lon,
            rng.choice(populations),
            rng.choice(areas),
        )
        for index, (lat, lon) in enumerate(coordinates)
    ]


def _generate_city_file_lines(rng, cities):
    def format_csv_line(city_id, name, lat, lon, population, area):
        quoted_name = '"' + (name or "").replace('"', '""').replace("\n", " ") + '"'
        fields = (city_id, area, lat, lon, quoted_name, population)
        return ",".join("" if field is None else str(field) for field in fields)

    lines = [
        format_csv_line(i, *_pick_city_attributes(rng, cities, i))
        for i in rng.choices(range(18, 45), k=40)
    ]
    return _assign_ids(rng, [(line,) for line in lines + EDGE_CASE_LINES])


def _generate_meter_readings(rng):
    rows = {}
    for _ in range(1500):
        second = (
            _random_second(rng) if rng.random() < 0.6 else 15 * rng.randrange(-10, 280)
        )
        second += rng.choice([0, 0, 0, 0.5, 0.999999, 0.000001])
        arrival_ts = at(
            second + rng.choice([0, 0, 0, 0.25, 10, 11, 15, 16, 24, 25, 300, -2, -40])
        )
        seq = rng.randrange(2500)
        event_ts = None if rng.random() < 0.03 else at(second)
        city_id = None if rng.random() < 0.03 else _random_city_id(rng)
        rows[seq, arrival_ts] = (seq, event_ts, city_id, _random_power(rng), arrival_ts)
    rows = [*rows.values(), (-1, None, None, None, at(4800))]
    return rows + rng.choices(rows, k=40) + [rows[0]] * 60


def _generate_topic_messages(rng, cities):
    payloads = EDGE_CASE_PAYLOADS * 2
    for _ in range(700):
        city_id = _random_city_id(rng)
        fields = _to_city_payload(_pick_city_attributes(rng, cities, city_id))
        fields |= {"id": city_id, "powerConsumptionDiff": rng.randrange(-4, 12) / 2}
        payloads.append(json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode())
    rows = [
        (
            at(_random_second(rng) + rng.choice([0, 0, 0.999])),
            rng.choice([None, b"key"]),
            payload,
        )
        for payload in payloads
    ]
    return _assign_ids(rng, rows)


def _generate_window_writes(rng, cities):
    keys = [(_random_second(rng), _random_city_id(rng)) for _ in range(1500)]
    keys += [(3625, city[0]) for city in cities] + [(410, HOT_CITY_ID)] * 100
    rows = []
    for second, city_id in keys:
        name, lat, lon, population, area = _pick_city_attributes(rng, cities, city_id)
        write_second = min(second + rng.choice([0, 0.5, 1, 1, 30, 61, 3000]), 3630)
        row = (
            at(write_second),
            at(second),
            city_id,
            lat,
            lon,
            name,
            area,
            population,
            _random_power(rng),
        )
        rows.append((second // 3, *row))
    return _assign_ids(rng, rows)


def _generate_pointer_writes(rng, window_writes):
    rows = []
    for batch_id in rng.choices([row[1] for row in window_writes] + [9999] * 30, k=200):
        write_second = batch_id * 3 + rng.choice([2, 3, 3.5, 60, 61, 62, 200])
        rows.append(
            (batch_id, at(write_second), at(batch_id * 3 + rng.choice([1, 2, 2])))
        )
    return [*_assign_ids(rng, rows), (10**6, 3625 // 3, at(3626), at(3625))]


def _generate_api_requests(rng):
    paths = (
        EDGE_CASE_PATHS + ["/api/recent"] * 200 + ["/api/most-recent-timestamp"] * 20
    )
    paths += [
        f"/api/by-city/{rng.choice([_random_city_id(rng)] * 20 + [31337])}"
        for _ in range(400)
    ]
    paths += [
        f"/api/by-timestamp/{to_epoch_millis(_random_second(rng) + i % 5 // 4 / 2)}"
        for i in range(60)
    ]
    rows = [
        (
            at(_random_second(rng) + rng.choice([0, 0, 0.5, 0.0009, 3600, -30])),
            path,
            rng.choice(LIMITS),
        )
        for path in paths
    ]
    return _assign_ids(rng, rows)


def _generate_dashboard_responses(rng, cities):
    def generate_city():
        city_id = _random_city_id(rng)
        return {
            "cityId": city_id,
            **_to_city_payload(_pick_city_attributes(rng, cities, city_id)),
        }

    def generate_power():
        return rng.choice([None, -1.5, 0, 16, _random_power(rng, odd=0)])

    paths = ["/api/recent", "/api/by-city/1"] * 2
    responses = [(path, body) for body in EDGE_CASE_BODIES for path in paths]
    for _ in range(60):
        entries = [
            {"city": generate_city(), "power": generate_power()}
            for _ in range(rng.randrange(6))
        ]
        snapshot = {
            "timestamp": to_epoch_millis(rng.randrange(10**7)),
            "power": entries,
        }
        points = [
            {"timestamp": to_epoch_millis(rng.randrange(9)), "power": generate_power()}
            for _ in range(4)
        ]
        responses.append(
            ("/api/recent", json.dumps(snapshot, indent=rng.choice([None, 1])))
        )
        responses.append(
            ("/api/by-city/x", json.dumps({"city": generate_city(), "power": points}))
        )
    rows = [
        (_random_city_id(rng), at(rng.randrange(5)), path, body)
        for path, body in responses
    ]
    return _assign_ids(rng, rows)
