"""Synthetic input rows for tests, including deliberately malformed records."""

import json
import os
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.schemas import INPUT_TABLE_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

PARAMETERS = {
    1: ("pm25", "µg/m³"),
    2: ("pm10", "μg/m³"),
    3: ("no2", "ppm"),
    6: ("so2", " PPB"),
    8: ("humidity", "percent"),
    12: (" Temperature", "F"),
}


def parse_ts(text: str) -> datetime:
    """Parse a naive UTC timestamp, defaulting the date to 2025-03-10 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2025-03-10 {text}")


def format_iso(ts: datetime) -> str:
    return f"{ts.isoformat()}Z"


def make_event(
    time: str, value, sensor_id=7, parameter_id=1, location_id=70, **fields
) -> dict:
    """Build a raw event."""
    name, units = PARAMETERS.get(parameter_id, (None, None))
    return {
        "source": "air_api",
        "sensor_id": sensor_id,
        "location_id": location_id,
        "parameter": {
            "id": parameter_id,
            "name": name,
            "units": units,
            "display_name": None,
        },
        "value": value,
        "datetime_utc": format_iso(parse_ts(time)),
        "datetime_local": None,
        "coordinates": {"lat": 1.5, "lon": 2.5},
        "ingested_at_utc": "2025-03-10T23:00:00Z",
        **fields,
    }


def make_archive_rows(events, arrived: str = "23:00") -> list[dict]:
    """Convert raw events to archive rows, assigning IDs in input order."""
    return [
        {"reading_id": i, "broker_ts": parse_ts(arrived), **event}
        for i, event in enumerate(events)
    ]


def make_location(location_id: int, lat, lon, **fields) -> dict:
    """Build a single listing for a location, using the location ID as the listing ID."""
    return {
        "listing_id": location_id,
        "location_id": location_id,
        "lat": lat,
        "lon": lon,
        **fields,
    }


def sensors(*pairs: tuple[int | None, int]) -> list[dict]:
    """Build sensor listings from (sensor_id, location_id) pairs, assigning IDs in input order."""
    return [
        {"listing_id": i, "sensor_id": sensor_id, "location_id": location_id}
        for i, (sensor_id, location_id) in enumerate(pairs)
    ]


def messages(payloads, first_id: int = 0, arrived: str = "23:00") -> list[dict]:
    """Build messages with sequential IDs, serializing dict payloads as JSON."""
    return [
        {
            "msg_id": first_id + i,
            "broker_ts": parse_ts(arrived),
            "payload": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
        }
        for i, payload in enumerate(payloads)
    ]


def make_record(time: str, value, parameter_id=1, **fields) -> dict:
    """Build one record for a measurement page."""
    return {
        "value": value,
        "parameter": {"id": parameter_id, "name": "pm25", "units": "µg/m³"},
        "period": {"datetimeTo": {"utc": format_iso(parse_ts(time)), "local": None}},
        **fields,
    }


def make_page(
    page_id: int, sensor_id: int, records, fetched_at: str = "2025-03-11 12:00"
) -> dict:
    """Build a measurement page. If ``records`` is not a list, it is used as the raw body."""
    body = json.dumps({"results": records}) if isinstance(records, list) else records
    return dict(
        page_id=page_id,
        sensor_id=sensor_id,
        page_no=1,
        fetched_at=parse_ts(fetched_at),
        body=body,
    )


def make_arrow_table(table: str, rows) -> pa.Table:
    """Build an Arrow table of input rows. Parsing the schema requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLE_SCHEMAS[table]))
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(spark, table: str, rows):
    return spark.createDataFrame(
        make_arrow_table(table, rows), INPUT_TABLE_SCHEMAS[table]
    )


def write_input_tables(data_dir, **tables) -> str:
    """Append one Parquet file to each table, with a later mtime than its existing files."""
    for table, rows in tables.items():
        table_dir = Path(data_dir, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table, rows), table_dir / f"{file_index:04}.parquet"
        )
        os.utime(
            table_dir / f"{file_index:04}.parquet", (1_700_000_000 + file_index,) * 2
        )
    return str(data_dir)


class EdgeCaseNetwork:
    """Generate a small sensor network with a high rate of edge cases and malformed data."""

    TOWNS = [
        (40.0, -74.0),
        (-21.0, 179.995),
        (89.97, 10.0),
        (0.001, 0.001),
        (60.0, 120.0),
    ]
    ODD_POSITIONS = [
        (None, 5.0),
        (NAN, 5.0),
        (95.0, 5.0),
        (5.0, -181.0),
        (0.0, 0.0),
        (0.0, 0.0),
    ]
    ODD_VALUES = [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        -999,
        9999,
        0.0,
        -0.0,
        -3.5,
        1000,
        1e21,
        35,
        25,
    ]
    ODD_TIMES = [
        None,
        "",
        "soon",
        "2025-02-30T10:00:00Z",
        "07/03/2025 14:00",
        "1970-01-01T00:00:00Z",
        "1969-12-31T23:59:30.5Z",
        "1801-06-01T12:00:00+02:00",
    ]
    ODD_PAYLOADS = [
        None,
        b"",
        b"ping",
        b"\xff\xfe",
        b"[{}]",
        b"{}",
        b"null",
        b'{"value": 1, "a',
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.locations = [-(2**63), -5, 0, 2**63 - 1, *range(2**40, 2**40 + 116)]
        active_locations = self.locations[:15]
        sensor_ids = iter([0, -1, 2**63 - 1, *range(2**33, 2**33 + 100)])
        self.sensors = [
            (next(sensor_ids), location, parameter)
            for location in active_locations
            for parameter in (1, self.random.choice([2, 2, 8, 8, 3, 6, 12]))
        ]

    def tables(self) -> dict[str, list[dict]]:
        return {table: list(getattr(self, table)()) for table in INPUT_TABLE_SCHEMAS}

    def _mostly(self, default, *alternatives, share=0.04):
        return (
            self.random.choice(alternatives)
            if self.random.random() < share
            else default
        )

    def _spelled(self, ts: datetime) -> str:
        tz = timezone(timedelta(minutes=self.random.choice([0, 345, -630])))
        local_iso = ts.replace(tzinfo=UTC).astimezone(tz).isoformat()
        return self._mostly(format_iso(ts), str(ts), local_iso, share=0.3)

    def _events(self, start: datetime, hours: int):
        """Yield (raw event, arrival time) pairs, skewed so the first sensor emits a third of them."""
        for i, (sensor, location, parameter) in enumerate(self.sensors):
            intervals = (
                [0.001, 15, 30, 30, 45, 1200]
                if i == 0
                else [30, 1800, 3600, 3600, 3600]
            )
            event_ts, value, flatline_steps = start, 30.0, 0
            while event_ts < start + timedelta(hours=hours):
                gap_seconds = self._mostly(
                    self.random.choice(intervals), 5400, 5401, 20_000, share=0.015
                )
                event_ts += timedelta(seconds=gap_seconds)
                flatline_steps = (
                    flatline_steps - 1 if flatline_steps else self._mostly(0, 7)
                )
                if not flatline_steps:
                    value = round(0.8 * value + self.random.gauss(6.5, 6))
                for _ in range(self._mostly(1, 2, 3, share=0.15)):
                    lag = self._mostly(
                        self.random.uniform(0, 600), -4000, 900, 40_000, share=0.2
                    )
                    yield self._event(sensor, location, parameter, event_ts, value), (
                        event_ts + timedelta(seconds=round(lag))
                    )

    def _event(self, sensor, location, parameter, event_ts, value) -> dict:
        name, units = PARAMETERS[parameter]
        parameter_struct = {
            "id": self._mostly(parameter, None, 2, 8),
            "name": self._mostly(name, None, "None", name.upper()),
            "units": self._mostly(units, None, "", "\U0001f32b", "％"),
            "display_name": 'a "quoted"\nname',
        }
        lat, lon = self._mostly((1.25, 2.5), (40, -74), *self.ODD_POSITIONS, share=0.3)
        return make_event(
            "00:00",
            self._mostly(value, value + 200, *self.ODD_VALUES, share=0.08),
            self._mostly(sensor, None, 404),
            location_id=self._mostly(location, None, 404, self.locations[1]),
            parameter=self._mostly(parameter_struct, None, share=0.01),
            datetime_utc=self._mostly(self._spelled(event_ts), *self.ODD_TIMES),
            datetime_local=self._mostly(self._spelled(event_ts), *self.ODD_TIMES),
            coordinates=self._mostly({"lat": lat, "lon": lon}, None),
        )

    def _numbered(self, rows, id_column: str):
        rows = list(rows)
        self.random.shuffle(rows)
        return [{**row, id_column: 2**45 * (i - 50)} for i, row in enumerate(rows)][
            ::-1
        ]

    def readings(self):
        events = self._events(parse_ts("2025-03-06 20:00"), 76)
        return self._numbered(
            ({**e, "broker_ts": ts} for e, ts in events), "reading_id"
        )

    def raw_messages(self):
        def make_payload(event: dict):
            field = self.random.choice(
                ["value", "sensor_id", "parameter", "coordinates"]
            )
            mistyped = {**event, field: self.random.choice(["2.5", "NaN", True, [1]])}
            payload = json.dumps(self._mostly(event, mistyped)).encode()
            return self._mostly(
                payload, payload[:-1], payload + b" x", *self.ODD_PAYLOADS, share=0.06
            )

        rows = (
            {"payload": make_payload(e), "broker_ts": ts}
            for e, ts in self._events(parse_ts("08:00"), 8)
        )
        return self._numbered(rows, "msg_id")

    def fast_clock_messages(self):
        return messages(
            [make_event("2035-01-01 00:00", 1.0)], first_id=10**9, arrived="09:00"
        )

    def measurement_pages(self):
        records_by_page: dict[tuple, list] = {}
        for event, arrival_ts in self._events(parse_ts("12:00"), 28):
            event_time = {
                "utc": event["datetime_utc"],
                "local": event["datetime_local"],
            }
            period_end = self._mostly(
                event_time, None, {}, "", "late", {"utc": None}, [], share=0.2
            )
            coordinates = {"latitude": 1.5, "longitude": self._mostly(2, None, "2")}
            measurement = {
                "value": event["value"],
                "parameter": event["parameter"],
                "period": self._mostly(
                    {"datetimeFrom": event_time, "datetimeTo": period_end}, None, 5
                ),
                "coordinates": self._mostly(
                    coordinates, None, {}, {"latitude": None}, share=0.3
                ),
            }
            fetched_at = arrival_ts.replace(
                hour=arrival_ts.hour // 6 * 6, minute=0, second=0, microsecond=0
            )
            records = records_by_page.setdefault(
                (event["sensor_id"] or 0, str(fetched_at)), []
            )
            records.append(self._mostly(measurement, None, 5, {}, share=0.02))
        edge_case_bodies = [
            None,
            "<html>",
            '{"results": null}',
            '{"results": [{"value": 1}',
            "[]",
            [],
        ]
        pages = (
            make_page(
                0,
                sensor,
                self._mostly(records, *edge_case_bodies, share=0.15),
                fetched_at,
            )
            for (sensor, fetched_at), records in records_by_page.items()
        )
        return self._numbered(pages, "page_id")

    def parameter_pages(self):
        entries = [
            [{"id": 9, "code": "PM25"}, {"id": 2, "code": "", "name": "PM10"}, None, 4],
            [
                {"id": 5, "name": "pm25"},
                {"id": 1, "code": "pm25"},
                {"id": 0, "code": "pm25"},
            ],
            [
                {"id": 3, "code": "NO2"},
                {"id": 8, "code": "ÉAU"},
                {"id": 6, "code": " so2"},
            ],
        ]
        bodies = [
            *(json.dumps({"results": results}) for results in entries),
            None,
            "<html>",
            "{}",
        ]
        return ({"page_no": i, "body": body} for i, body in enumerate(bodies))

    def location_listings(self):
        def make_listing(index: int, location):
            lat, lon = self.TOWNS[index % len(self.TOWNS)]
            jitter = self.random.choice([0, 0.002, 0.02, 0.02, 0.06])
            lat = min(lat + self.random.uniform(-jitter, jitter), 90.0)
            lon += self.random.uniform(-jitter, jitter) * (3000 if lat > 89 else 1)
            lat, lon = self._mostly(
                (lat, (lon + 180) % 360 - 180), *self.ODD_POSITIONS, share=0.1
            )
            return {
                "location_id": location,
                "name": "測站",
                "country": self._mostly("XA", "XB", None, share=0.3),
                "provider": self._mostly("Big", "Small", None, share=0.3),
                "is_monitor": self._mostly(index % 7 == 0, None),
                "lat": lat,
                "lon": lon,
                "parameter_ids": self._mostly(
                    [1, 2], None, [], [None, 3], [None], [8], share=0.4
                ),
            }

        indexed_locations = [
            *enumerate(self.locations),
            *enumerate(self.locations[:20]),
            (0, None),
        ]
        return self._numbered(
            (make_listing(*pair) for pair in indexed_locations), "listing_id"
        )

    def sensor_listings(self):
        pairs = [(sensor, location) for sensor, location, _ in self.sensors[:-2]]
        extra_sensor_ids = [None, 0, *range(2**33, 2**33 + 8), *range(500, 700)]
        pairs += [
            (sensor, self.random.choice([404, *self.locations]))
            for sensor in extra_sensor_ids
        ]
        return self._numbered(sensors(*pairs), "listing_id")

    def sensor_cursors(self):
        times = [
            "18:00",
            "20:00",
            "2025-03-11 18:00",
            "2035-01-01 00:00",
            "1960-01-01 00:00",
        ]
        for sensor in [404, *(sensor for sensor, _, _ in self.sensors[::2])]:
            yield {
                "sensor_id": sensor,
                "cursor_ts": parse_ts(self.random.choice(times)),
            }

    def poll_scopes(self):
        centres = [f" {lat}, {lon} " for lat, lon in self.TOWNS]
        centres += ["-21,-180", "90,0", "91,0", "NaN,0", "1,2,3", "", None]
        bboxes = [
            "-180,-90,180,90",
            "-999,-99,999,99",
            "179,-22,-179,-20",
            "120,60,120,60",
        ]
        bboxes += ["1;2", " "]
        codes = [None, " , ", "x", "éau,,NO2 ", "pm25", "so2"]
        for scope_id in range(150):
            yield {
                "scope_id": scope_id,
                "centre": self.random.choice(centres),
                "radius_m": self.random.choice(
                    [None, -1, 1, 200, 3000, 3_000_000, 2**31 - 1]
                ),
                "bbox": self._mostly(
                    None, "", "-74.02,39.99,-73.9,40.5", *bboxes, share=0.4
                ),
                "parameter_codes": self.random.choice(codes),
            }

    def _windows(self, start: datetime):
        for sensor, location, parameter in self.sensors[:12]:
            for minute in (0, 1, 30, 60, 120):
                name, units = PARAMETERS[parameter]
                yield {
                    "sensor_id": sensor,
                    "parameter_name": self._mostly(name, None, share=0.2),
                    "units": self._mostly(units, "", share=0.2),
                    "location_id": self._mostly(location, None, share=0.2),
                    "window_start_utc": str(start + timedelta(minutes=minute)),
                    "window_end_utc": str(start + timedelta(minutes=minute + 1)),
                    "count": self.random.randrange(4),
                }

    def serving_items(self):
        averages = [
            "0",
            "1.5",
            "1.5",
            "-2.25",
            "12345678901234567.123456789012345678",
            "1e-18",
        ]
        for window in (
            *self._windows(parse_ts("09:00")),
            *self._windows(parse_ts("23:00")),
        ):
            yield {
                **window,
                "pk": f"{window['sensor_id']}#{window['parameter_name']}",
                "sk": window["window_end_utc"],
                "window_start_utc": self._mostly(window["window_start_utc"], "unknown"),
                "avg_value": self._mostly(Decimal(self.random.choice(averages)), None),
            }

    def agg_messages(self):
        def make_message(window: dict) -> dict:
            revision = {
                **window,
                "avg_value": self._mostly(self.random.random(), "NaN", 1e20),
            }
            non_null_fields = (name for name in revision if revision[name] is not None)
            record = {
                name: revision[name]
                for name in non_null_fields
                if self._mostly(True, False)
            }
            payload = self._mostly(json.dumps(record).encode(), *self.ODD_PAYLOADS)
            return {
                "payload": payload,
                "broker_ts": parse_ts(self.random.choice(["10:00", "11:00"])),
            }

        starts = ("09:00", "09:00", "09:00", "09:01")
        windows = (
            window for start in starts for window in self._windows(parse_ts(start))
        )
        return self._numbered(map(make_message, windows), "msg_id")

    def sensor_inspections(self):
        inspections = (
            {
                "sensor_id": sensor,
                "inspected_day": date(2025, 3, day),
                "faulty": self.random.choice([True, False, False, None]),
            }
            for sensor, _, _ in self.sensors
            for day in (7, 7, 8)
        )
        rows = self._numbered(inspections, "inspection_id")
        return rows + rows[:5]
