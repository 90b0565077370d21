"""Synthetic test data for a small sensor network, covering as many edge cases as possible.

The data is skewed: one site has a third of the rows and hundreds of versions. Timestamps include fractional
seconds, pre-1970 dates and daylight-saving gaps. Stations lie on boundaries, poles and the antimeridian.
The malformed CSV and GeoJSON inputs are intentional.
"""

import json
import random
from datetime import datetime, timedelta

from airshed.schemas import MEASURES
from tests.building import INF, NAN, parse_timestamp

HOT_SITE = 101
BIG_ID = 2**62 + 1

STATION_ROWS = [
    (HOT_SITE, "Orrowmere Gate", 1.0, 1.0),
    (102, "Orrowmere Gate", 1.0, 1.0),
    (103, "orrowmere gate", 1.005, 1.01),
    (104, "Orrowmere Gate ", 1.02, 1.015),
    (105, None, 3.5, 3.5),
    (106, None, 2.0, 4.0),
    (107, 'Café, "Old" Quay', 5.5, 1.5),
    (108, "", 5.0, 1.5),
    (109, "x" * 46, 2.0, 5.0),
    (110, "\U0001f32b" * 45, 5.0, -3.0),
    (111, "Two\nlines", 5.0, 7.0),
    (112, "No place", None, 1.0),
    (113, "Not a place", NAN, INF),
    (114, "Off the globe", 95.0, 1.0),
    (115, "East of the date line", -17.0, -179.999),
    (116, "West of the date line", -17.0, 179.995),
    (117, "Pole", 90.0, 0.0),
    (118, "Near the pole", 89.991, 170.0),
    (119, "Silent", 0.0, -0.0),
    (-5, "Negative id", 1.0, 7.0),
    (BIG_ID, "Large id", 1.001, 7.0),
]
SITE_IDS = [station[0] for station in STATION_ROWS if station[0] != 119] + [900, 901]

CONSTITUENCIES = [
    (1, "zone north"),
    (2, "zone east"),
    (3, "zone south"),
    (4, "zone west"),
    (5, "zone west"),
    (6, "overlap"),
    (7, None),
    (8, "y" * 46),
    (9, "wrong nesting"),
    (BIG_ID, "pacific"),
]

MEASURE_DICTIONARY = [
    ("NOx", 'Both oxides, "total"', "µg/m³"),
    ("nox", None, "ppb"),
    ("NO2", "d" * 257, None),
    ("PM10 ", "d" * 256, "µg/m³"),
    ("Temperature", "", "°C"),
    ("Smoke", "Retired", "u" * 46),
]

_PERIOD_STARTS = [
    "1969-12-31 05:00",
    "2014-12-31 10:00",
    "2021-03-13 12:00",
    "2021-12-31 08:00",
    "2022-03-12 20:00",
    "2022-10-29 12:00",
    "2023-10-21 09:00",
    "2024-05-31 10:00",
]


def _make_bbox_ring(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def _make_polygon(*rings):
    return {"type": "Polygon", "coordinates": list(rings)}


def _make_feature(geometry):
    return {"geometry": geometry, "properties": {"type": "area"}, "type": "Feature"}


def _make_feature_collection(*geometries):
    return {
        "type": "FeatureCollection",
        "features": [_make_feature(geometry) for geometry in geometries],
    }


def _make_boundary_files():
    south = _make_polygon(_make_bbox_ring(0, 0, 4, 4))
    shapes = {
        ("zone_north", 2010): _make_polygon(
            _make_bbox_ring(0, 4, 4, 8), _make_bbox_ring(1, 5, 2, 6)[::-1]
        ),
        ("zone_east", 2010): _make_feature(
            _make_polygon(
                [[4, 0, 9], [8, 0, 9], [8, 2, 9], [6, 2, 9], [6, 8, 9], [4, 8, 9]]
            )
        ),
        ("zone_south", 2010): _make_feature_collection(
            south, None, _make_polygon(_make_bbox_ring(0.5, 0.5, 2, 2))
        ),
        ("zone_west", 2010): {
            "type": "MultiPolygon",
            "coordinates": [
                [_make_bbox_ring(-4, 0, -2, 2)],
                [_make_bbox_ring(-4, 4, -2, 6)],
            ],
        },
        ("overlap", 2010): _make_polygon([[3, 3], [5, 3], [3, 5]]),
        ("Zone_South", 2010): south,
        ("pacific", 2010): _make_polygon(_make_bbox_ring(-700, -20, 700, -10)),
        ("wrong_nesting", 2010): {
            "type": "Polygon",
            "coordinates": _make_bbox_ring(0, 0, 9, 9),
        },
        ("a_point", 2010): {"type": "Point", "coordinates": [1, 1]},
        ("zone_south", 2024): _make_polygon(
            _make_bbox_ring(0.999, 0.999, 1.001, 1.001)
        ),
        ("zone_north", 2024): _make_polygon(_make_bbox_ring(1.002, 0, 9, 9)),
        ("zone_south", 1999): south,
    }
    texts = {key: json.dumps(shape) for key, shape in shapes.items()}
    texts["cut_off", 2010] = json.dumps(south)[:-1]
    texts["trailing_text", 2010] = json.dumps(south) + "}"
    texts["nothing", 2024] = ""
    return [
        (f"{stem}.geojson", edition, text) for (stem, edition), text in texts.items()
    ]


def _generate_measures(rng: random.Random) -> dict:
    def generate_value():
        if rng.random() < 0.06:
            return rng.choice([None, NAN, INF, -INF, -0.0, -3.5, 1500.0])
        return round(rng.uniform(5, 160), 1)

    return {name: generate_value() for name in MEASURES[:-2]} | {
        "pressure": 1013.0,
        "so2": None,
    }


def _generate_timestamps(rng: random.Random, site_id: int) -> list[datetime | None]:
    timestamps = [None]
    for start in _PERIOD_STARTS if site_id != 901 else []:
        for hour in range(30):
            if rng.random() < 0.88:
                timestamp = parse_timestamp(start) + timedelta(hours=hour)
                timestamps += [timestamp] * rng.choice([1] * 9 + [3])
                if site_id == HOT_SITE:
                    timestamps += [
                        timestamp + timedelta(seconds=rng.uniform(0, 3599))
                        for _ in range(11)
                    ]
    return timestamps


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = [
        {"site_id": site_id, "date_time": timestamp, **_generate_measures(rng)}
        for site_id in SITE_IDS
        for timestamp in _generate_timestamps(rng, site_id)
    ]
    for row in rows:
        near_new_year = row["date_time"] and abs(
            row["date_time"] - parse_timestamp("2022-01-01")
        ) < timedelta(hours=6)
        if near_new_year or row["site_id"] == 102:
            row["no2"] = 120.5
    rows += rng.sample(rows, 50)
    rng.shuffle(rows)
    return [{**row, "reading_id": index * 97 - 500} for index, row in enumerate(rows)]


def _generate_feed_messages(rng: random.Random, readings: list[dict]) -> list[dict]:
    messages = []
    for index in range(1500):
        event_time = parse_timestamp("2024-12-31 06:00") + timedelta(
            minutes=30 * rng.randrange(120)
        )
        delay = rng.choice([0, 0, 60.25, 600, 3600, 7200, 7200.000001, -0.5, 90_000])
        message = {
            "message_id": index * 3,
            "received_at": event_time + timedelta(seconds=delay),
            "reading_id": BIG_ID + rng.randrange(4000),
            "site_id": rng.choice([HOT_SITE] * 11 + SITE_IDS),
            "date_time": event_time,
            **_generate_measures(rng),
        }
        if rng.random() < 0.1:
            existing_reading = rng.choice(readings)
            message |= rng.choice(
                [existing_reading, {"reading_id": existing_reading["reading_id"]}]
            )
        if rng.random() < 0.08:
            null_overrides = [
                {"reading_id": None},
                {"site_id": None},
                {"date_time": None},
            ]
            message |= rng.choice(
                [*null_overrides, {"date_time": parse_timestamp("2000-01-01")}]
            )
        messages.append(message)
    messages += rng.choices(messages, k=120)
    rng.shuffle(messages)
    return messages


def _format_timestamp_randomly(
    rng: random.Random, timestamp: datetime | None
) -> str | None:
    if timestamp is None or rng.random() < 0.04:
        malformed = [
            "2022-02-30 08:00:00",
            "2022-03-01 24:00:00",
            "2022-03-01 08:00",
            " 2022-03-01 08:00:00",
        ]
        boundary_values = [
            "2023-10-22 00:00:00.999Z",
            "2023-10-22 00:00:01",
            "2015-01-01 01:00:00+01:00",
        ]
        return rng.choice(
            [None, "2022-03-01 08:00:00+0100", "", "n/a", *malformed, *boundary_values]
        )
    return timestamp.isoformat(rng.choice(" T")) + rng.choice(
        ["", "Z", "+00:00", "+01:00", "-03:30"]
    )


def _generate_raw_readings(rng: random.Random, readings: list[dict]) -> list[dict]:
    return [
        {
            **row,
            "objectid2": 3_000_000_000 + index,
            "date_time": _format_timestamp_randomly(rng, row["date_time"]),
            "site_id": row["site_id"] if index % 50 else None,
        }
        for index, row in enumerate(rng.sample(readings, 2500))
    ]


def _generate_export_files(rng: random.Random, readings: list[dict]) -> list[tuple]:
    bulk_lines = ["PM2_5,Site_ID,Date_Time,ObjectId2,VPM2_5"]
    for index, row in enumerate(rng.sample(readings, 1000)):
        timestamp = _format_timestamp_randomly(rng, row["date_time"]) or ""
        volatile_pm = rng.choice(["", "NaN", "-2"])
        bulk_lines.append(
            f"{index % 90}.5,{row['site_id']},{timestamp},{index},{volatile_pm}"
        )
    edge_case_lines = [
        '"note",objectid2,SITE_ID,date_time,NO2,ObjectId',
        f'"iced, ""badly""",{BIG_ID},101.0,"2022-03-01T08:00:00.5Z",1e2,junk',
        '5" pipe,2,103,2022-03-01 09:00:00+01:00,"",',
        "",
        ",3,,,.5,",
        ",,101,2022-03-01 08:00:00,1,",
        ",4,101.5,2022-03-01 08:00:00,1,",
        ",5,101,2022-03-01 08:00:00,1d,",
        ",6,101,2022-03-01 08:00:00, 1,",
        ",7,NaN,2022-03-01 08:00:00,1,",
        ",99999999999999999999,101,2022-03-01 08:00:00,1,",
        ",8,101,2022-03-01 08:00:00,1",
        ",9,101,2022-03-01 08:00:00,1,,",
        " ",
        '"note",objectid2,SITE_ID,date_time,NO2,ObjectId',
    ]
    return [
        ("many.csv", "\n".join(bulk_lines)),
        ("many again + 100%.csv.csv", "\n".join(bulk_lines) + "\n"),
        ("odd.csv", "\r\n\r\n" + "\r\n".join(edge_case_lines) + "\r\n"),
        ("marked.csv", "\ufeffSite_ID,ObjectId2\n101,10\n101,10\n"),
        ("header_only.csv", "Site_ID,Date_Time\n"),
        ("blank.csv", "\n"),
        ("empty.csv", ""),
    ]


def _generate_record_versions(
    rng: random.Random, readings: list[dict], keys: list[int], generate_attributes
) -> list[tuple]:
    timestamps = [row["date_time"] for row in rng.sample(readings, 400)] + [None]
    versions = [
        (index, key, rng.choice(timestamps), *generate_attributes())
        for index, key in enumerate(keys)
    ]
    return versions + rng.sample(versions, 10)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    readings = _generate_readings(rng)

    def generate_station_attributes():
        _, name, latitude, longitude = rng.choice(STATION_ROWS[:1] * 12 + STATION_ROWS)
        return name, rng.choice([3] * 6 + [None, 1, 2, 77]), latitude, longitude

    return {
        "readings": readings,
        "reading_feed": _generate_feed_messages(rng, readings),
        "raw_readings": _generate_raw_readings(rng, readings),
        "export_files": _generate_export_files(rng, readings),
        "stations": STATION_ROWS,
        "constituencies": CONSTITUENCIES,
        "boundary_files": _make_boundary_files(),
        "measure_dictionary": MEASURE_DICTIONARY,
        "station_versions": _generate_record_versions(
            rng,
            readings,
            [HOT_SITE] * 300 + SITE_IDS[2:] * 4,
            generate_station_attributes,
        ),
        "constituency_versions": _generate_record_versions(
            rng, readings, [1, 3] * 9, lambda: [rng.choice(["old", "Old", None])]
        ),
    }
