"""Synthetic test data for a small sensor fleet, with edge cases in every input table."""

import json
import math
from datetime import datetime, timedelta
from random import Random

NOW = datetime(2025, 3, 4, 9, 22)
MIDNIGHT = datetime(2025, 3, 4)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

STATIONS = ["north", "North", " north", "south", "stale", "mute"]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "<html>",
    "{}",
    "[]",
    "null",
    '{"items": [1]}',
    '[{"ID": "so',
    "[3]",
]


def build_fleet(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, in arrival order."""
    rng = Random(seed)
    schedules = _generate_schedules(rng)
    sensors = [*schedules, "new", "new late"]
    sites = _generate_sites(rng, [*sensors[:-1], "idle"])
    return {
        "sites": sites,
        "stations": _generate_stations(rng),
        "readings": _generate_readings(rng, schedules),
        "observations": _generate_observations(rng),
        "bias_log": _generate_bias_log(rng, [*sensors[:-3], "retired"]),
        "forecast_archive": _generate_archive(rng, [*sensors[:6], "idle"]),
        "sensor_payloads": _generate_sensor_payloads(rng, sensors),
        "station_payloads": _generate_station_payloads(rng),
        "reading_files": [(sensor, _generate_csv_store(rng)) for sensor in sensors],
        "bias_files": [(sensor, _generate_json_log(rng)) for sensor in sensors[1:]],
    }


def _generate_schedules(rng: Random) -> dict[str, list]:
    """Return reading timestamps by sensor ID. Both the IDs and the timestamps cover edge cases."""
    return {
        "007": [NOW - 2 * MINUTE - step * 10 * MINUTE for step in range(1400)],
        "7": [NOW - timedelta(seconds=rng.uniform(0, 9 * 86400)) for _ in range(900)],
        "three years": [MIDNIGHT + 2 * HOUR - step * 36 * HOUR for step in range(750)],
        "a/b=c%": [MIDNIGHT - rng.randrange(5000) * HOUR for _ in range(150)],
        "Même jour": [MIDNIGHT - 3 * DAY + step * 30 * MINUTE for step in range(40)],
        "": [MIDNIGHT + 12 * HOUR - step * DAY for step in range(1, 80)],
        "A": [MIDNIGHT - DAY + step * HOUR for step in range(34)],
        "a": [NOW - step * HOUR for step in range(4)],
        "last year": [MIDNIGHT - 368 * DAY + step * HOUR for step in range(240)],
        "fast clock": [
            *(MIDNIGHT - step * 7 * HOUR for step in range(90)),
            NOW + 40 * MINUTE,
        ],
        "undated": [None, None],
    }


def _value(rng: Random, mean: float = 20.0, digits: int = 2) -> float | None:
    if rng.random() < 0.1:
        return rng.choice([None, math.nan, math.inf, -math.inf, 0.0, -127.0])
    return round(rng.gauss(mean, 4), digits)


def _random_value_string(rng: Random):
    number = round(rng.gauss(20, 4), 1)
    edge_cases = [
        None,
        "",
        "None",
        "nan",
        "1d",
        "0x1p3",
        "1e999",
        0,
        "0",
        f" {number} ",
        "2e1",
        True,
    ]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.2
        else rng.choice([number, str(number)])
    )


def _random_time_string(rng: Random, time: datetime) -> str | None:
    edge_cases = [
        None,
        "",
        "2025-02-30 10:00:00",
        "2025-03-04 24:00:00",
        f"{time}.5",
        time.isoformat(),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.1 else str(time)


def _with_sequence_numbers(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Prefix rows with increasing sequence numbers that have both small and very large gaps."""
    sequence_number, numbered_rows = -50, []
    for row in rows:
        sequence_number += rng.choice([1, 1, 7, 10**9])
        numbered_rows.append((sequence_number, *row))
    return numbered_rows


def _generate_sites(rng: Random, sensors: list[str]) -> list[tuple]:
    locations = [(30.0, 76.0), (89.9, 10.0), (-17.0, -179.9)]
    locations += [(None, 76.0), (math.nan, 1.0), (0.0, 0.0)]
    stations = [
        "north",
        "north",
        "south",
        "stale",
        "North",
        "north",
        "mute",
        None,
        "typo",
    ]
    locations += [(rng.gauss(30, 0.2), rng.gauss(76, 0.2)) for _ in sensors]
    stations += rng.choices(STATIONS[:4], k=len(sensors))
    return [
        (sensor, *location, station)
        for sensor, location, station in zip(sensors, locations, stations)
    ]


def _generate_stations(rng: Random) -> list[tuple]:
    locations = [(str(rng.gauss(30, 0.2)), str(rng.gauss(76, 0.2))) for _ in range(80)]
    locations += [("30.01", " 76.01 ")] * 8 + [
        ("-17.05", "179.95"),
        ("90.05", "190"),
        ("3e1", "+436"),
    ]
    locations += [(None, "1"), (" ", "1"), ("0.0", "76"), ("nan", "76"), ("30°", "76")]
    rng.shuffle(locations)
    station_ids = [*STATIONS, None, "closed"]
    return _with_sequence_numbers(
        rng,
        [
            (rng.choice(station_ids), 'Pass "é"', *location, "NA")
            for location in locations
        ],
    )


def _generate_readings(rng: Random, schedules: dict[str, list]) -> list[tuple]:
    events = [(sensor, time) for sensor, times in schedules.items() for time in times]
    events += rng.sample(events, len(events) // 8)
    events.sort(key=lambda row: (row[1] or NOW) + rng.choice([0, 0, 0, 1, 90]) * HOUR)
    rows = _with_sequence_numbers(
        rng, [(*row, _value(rng), _value(rng, 50), None) for row in events]
    )
    return sorted(rows + rng.sample(rows, 100), key=lambda row: row[0])


def _generate_observations(rng: Random) -> list[tuple]:
    events = []
    for station in STATIONS[:-1]:
        end = MIDNIGHT - 5 * DAY if station == "stale" else MIDNIGHT + 10 * HOUR
        for step in range(260):
            time = end - step * 45 * MINUTE
            extra_times = rng.choice(
                [[], [], [], [time], [time + timedelta(seconds=40)], [None]]
            )
            events += [(station, observed_at) for observed_at in [time, *extra_times]]
    events.sort(key=lambda row: (row[1] or NOW) + rng.choice([0, 0, 1, 90]) * HOUR)
    return _with_sequence_numbers(
        rng, [(*row, _value(rng, digits=1), _value(rng)) for row in events]
    )


def _generate_bias_log(rng: Random, sensors: list[str]) -> list[tuple]:
    # Use few distinct timestamps so they are repeatedly evicted from the log and reinserted.
    timestamps = [MIDNIGHT + 10 * HOUR - step * 15 * MINUTE for step in range(22)]
    weights = [40] + [1] * (len(sensors) - 1)
    rows = [
        (sensor, rng.choice(timestamps), _value(rng, 0), _value(rng), _value(rng))
        for sensor in rng.choices(sensors, weights, k=400)
    ]
    return _with_sequence_numbers(
        rng, [*rows, ("never measured", NOW, math.nan, None, 20.0)]
    )


def _generate_archive(rng: Random, sensors: list[str]) -> list[tuple]:
    rows = []
    for sensor in sensors:
        issue_times = [
            NOW - timedelta(seconds=rng.uniform(0, 6 * 86400)) for _ in range(6)
        ]
        for issued_at in issue_times + ([NOW] if sensor == "7" else []):
            start = issued_at.replace(
                minute=rng.choice([0] * 9 + [30]), second=0, microsecond=0
            )
            rows += rng.choice([1, 1, 2]) * [
                (
                    sensor,
                    issued_at,
                    start + lead_hours * HOUR,
                    lead_hours,
                    _value(rng),
                    _value(rng),
                )
                for lead_hours in range(1, rng.choice([49, 49, 49, 3]))
            ]
    return rows


def _generate_sensor_payloads(rng: Random, sensors: list[str]) -> list[tuple]:
    rows = []
    for fetch_index, sensor in enumerate(
        rng.choices(sensors + ["007"] * 8 + ["new late"] * 2, k=90)
    ):
        fetched_at = NOW + (2 * fetch_index + rng.randrange(-15, 15)) * MINUTE
        lag = rng.choice([0, 3, 6, 20]) * DAY if sensor == "new late" else timedelta()
        times = [fetched_at - lag - rng.randrange(-5, 60) * MINUTE for _ in range(8)]
        times += [fetched_at - lag - rng.randrange(400) * HOUR for _ in range(6)]
        items = [
            {
                "TimeStamp": _random_time_string(rng, time),
                "CurrentTemperature": _random_value_string(rng),
                rng.choice(
                    ["Humidity", "humidity", "Wind Speed"]
                ): _random_value_string(rng),
            }
            for time in times + times[:2]
        ]
        rows.append((sensor, fetched_at, json.dumps({"items": items})))
    rows[3:3] = [("broken", NOW, body) for body in MALFORMED_PAYLOADS]
    return _with_sequence_numbers(rng, rows)


def _generate_station_payloads(rng: Random) -> list[tuple]:
    rows = []
    for fetch_index in range(60):
        fetched_at = NOW + (3 * fetch_index + rng.randrange(-6, 6)) * MINUTE
        records = []
        for station in rng.choices([*STATIONS[:-1], "opened", None], k=6):
            lag = (
                40 * HOUR if station == "stale" else rng.randrange(-2, 20) * 5 * MINUTE
            )
            observed_utc = (
                fetched_at.replace(minute=fetched_at.minute // 5 * 5)
                - 330 * MINUTE
                - lag
            )
            records.append(
                {
                    "ID": station,
                    "STATION": rng.choice(['Pass "é"', "Mile 12, \\ [x]", None]),
                    "Latitude": rng.choice(["30.01", 30.5]),
                    "Longitude": " 76.01 ",
                    "DATE": rng.choice(
                        [str(observed_utc.date())] * 12 + [None, "04-03-2025"]
                    ),
                    "TIME": rng.choice(
                        [str(observed_utc.time())] * 12 + [None, " ", "25:00:00"]
                    ),
                    "CURR_TEMP": _random_value_string(rng),
                    "RH": _random_value_string(rng),
                }
            )
        rows.append((fetched_at, json.dumps(records)))
    return _with_sequence_numbers(
        rng, rows + [(NOW, body) for body in MALFORMED_PAYLOADS]
    )


def _generate_csv_store(rng: Random) -> str | None:
    extra_columns = rng.sample(["Humidity", "Pressure", "Status"], rng.randrange(4))
    header = rng.sample(
        ["TimeStamp", "CurrentTemperature", *extra_columns], 2 + len(extra_columns)
    )
    lines = [",".join(header)]
    for _ in range(rng.choice([0, 3, 120, 120, 120])):
        time = _random_time_string(
            rng, NOW + 3 * HOUR - rng.randrange(-1, 150) * 20 * MINUTE
        )
        cells = {"TimeStamp": time or "", "Status": '"lid ""open"", check"'}
        fields = [cells.get(name, f'"{_random_value_string(rng)}"') for name in header]
        lines.append(",".join(fields[: rng.choice([1] + [len(fields)] * 20)]))
    return rng.choice(
        [None, ""] + [newline.join(lines) for newline in ("\n", "\r\n")] * 6
    )


def _generate_json_log(rng: Random) -> str | None:
    entries = [
        {
            "date": rng.choice([f"{timestamp:%Y-%m-%d %H:%M}"] * 9 + ["NaT"]),
            "error": rng.choice([_value(rng, 0)] * 9 + ["1.5"]),
            "local_temp": _value(rng),
            "imd_temp": _value(rng),
        }
        for timestamp in (
            NOW + (5 * step - 2) * MINUTE for step in range(rng.randrange(30))
        )
    ]
    return rng.choice(MALFORMED_PAYLOADS[:5] + [json.dumps(entries, indent=4)] * 12)
