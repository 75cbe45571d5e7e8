"""A worked example, small enough to check by hand: three cities and six readings."""

import json

from tests.support import at

CITY_CSV = """\
1,12.5,50.5,8.25,Altheim,125
2,40,51,7.5,"Süd, Ost",375
3,80,48.25,11.75,Leerdorf,500
"""
CITIES = [
    (1, "Altheim", 50.5, 8.25, 125, 12.5),
    (2, "Süd, Ost", 51.0, 7.5, 375, 40.0),
    (3, "Leerdorf", 48.25, 11.75, 500, 80.0),
]
ALTHEIM = dict(
    zip(("cityId", "name", "lat", "lon", "population", "area"), CITIES[0], strict=True)
)

# (time in seconds, city ID, power) for each reading.
_MEASUREMENTS = [
    (0.2, 1, 10.0),
    (0.7, 1, 5.0),
    (1.5, 2, 20.0),
    (14.9, 1, 1.0),
    (15.0, 1, 2.0),
    (40.0, 2, 4.0),
]
READINGS = [
    (seq, at(second), city_id, power, at(second))
    for seq, (second, city_id, power) in enumerate(_MEASUREMENTS, start=1)
]

# (city ID, first window end, last window end, power per window) for each range.
_WINDOW_RANGES = [
    (1, 1, 14, 15),
    (1, 15, 15, 16),
    (1, 16, 29, 3),
    (1, 30, 30, 2),
    (2, 2, 16, 20),
    (2, 41, 55, 4),
]
EXPECTED_WINDOWS = sorted(
    (at(end), city_id, float(power))
    for city_id, first, last, power in _WINDOW_RANGES
    for end in range(first, last + 1)
)


def make_window_row(timewindow, city_id, power, name=None):
    """Build a ``by_time`` row for one of the example cities."""
    _, default_name, lat, lon, population, area = CITIES[city_id - 1]
    return (
        timewindow,
        city_id,
        lat,
        lon,
        name or default_name,
        area,
        population,
        power,
    )


def make_message(offset, second, city_id, power, **attributes):
    payload = {"id": city_id, **attributes, "powerConsumptionDiff": power}
    return (offset, at(second), None, json.dumps(payload).encode())


MESSAGES = [
    make_message(offset, *measurement)
    for offset, measurement in enumerate(_MEASUREMENTS)
]
