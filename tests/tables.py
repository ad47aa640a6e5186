"""Small test tables built in Python. All values are synthetic; invalid ones are intentional."""

import json
import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homefeed.schema import FIELDS, HOME_TYPES, TABLE_SCHEMAS

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
NEW_YEAR_MS = 1_704_067_200_000
INT_MAX = 2**31 - 1

CITIES = [
    {"city": "Alder Bay", "zipcode": "90001", "latitude": 34.0, "longitude": -118.0},
    {"city": "Peña Alta", "zipcode": "90002", "latitude": 34.06, "longitude": -118.0},
    {"city": "PEÑA ALTA", "zipcode": "90002", "latitude": 34.0, "longitude": -118.06},
    {"city": "Far Point", "zipcode": "90004", "latitude": -0.02, "longitude": 179.98},
    {"city": "Ghost Town", "zipcode": "90005", "latitude": 10.0, "longitude": 10.0},
]


def utc_time(seconds: float) -> datetime:
    return NEW_YEAR + timedelta(seconds=seconds)


def naive_time(seconds: float) -> datetime:
    """Return `utc_time(seconds)` as a naive datetime, matching timestamps collected from Spark."""
    return utc_time(seconds).replace(tzinfo=None)


def payload(seconds: float, **keys) -> bytes:
    return json.dumps(
        {"timestamp": NEW_YEAR_MS + round(seconds * 1000), **keys}
    ).encode()


def make_messages(
    payloads: Iterable[bytes | None], first_offset: int = 0
) -> list[dict]:
    return [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "arrived_at": utc_time(0),
            "payload": content,
        }
        for offset, content in enumerate(payloads, first_offset)
    ]


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the given table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_tables(data_dir: str, **tables: list[dict]) -> str:
    """Write every table as Parquet. Tables that are not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, [])), f"{data_dir}/{table}.parquet"
        )
    return data_dir


def stored_events(data_dir: str, *columns: str) -> list[dict]:
    path = f"{data_dir}/listing_events.parquet"
    return pq.read_table(path, columns=list(columns) or None).to_pylist()


class StreamSource:
    """A streaming source for one table, backed by a directory of Parquet files."""

    def __init__(self, spark: SparkSession, base_dir: str, table: str):
        self._spark = spark
        self._path = Path(base_dir) / "feed"
        self._table = table
        self._path.mkdir()

    def add(self, rows: list[dict]) -> None:
        file_index = len(list(self._path.iterdir()))
        pq.write_table(
            _to_arrow_table(self._table, rows), self._path / f"{file_index}.parquet"
        )

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(TABLE_SCHEMAS[self._table]).parquet(
            str(self._path)
        )


def write_edge_case_tables(data_dir: str, seed: int = 7) -> str:
    """Write tables with many ties, nulls, boundary and extreme values, and one hot key per key type."""
    generator = _EdgeCaseGenerator(seed)
    events = [{"event_id": i, **generator.event()} for i in range(1500)]
    messages = generator.messages(900)
    return write_tables(
        data_dir,
        listing_events=events + generator.sample(events, 60) + events[:1] * 40,
        topic_messages=messages,
        listing_drafts=[{"draft_id": i, **generator.draft()} for i in range(300)],
        archive_lines=generator.lines(messages, 400),
        index_docs=[{"doc_id": i, **generator.document()} for i in range(400)],
        offset_commits=[generator.commit() for _ in range(40)],
        cities=CITIES,
    )


class _EdgeCaseGenerator(random.Random):
    UNREADABLE = (
        None,
        b"",
        b"  \n",
        b"ping",
        b"null",
        b"42",
        b'"text"',
        b"[1, 2]",
        b'[{"city": "x"}]',
        b"{}",
        b' \r\n{ "city" :\n"Alder Bay" }\n',
        b'{"city": "Alder',
        b"{'city': 'x'}",
        b'{"city": "Pe\xf1a"}',
        b"\xff\xfe\x00",
        b'{"city": "a\nb"}',
    )
    MISTYPED = (
        {"price": "$1,250,000.50"},
        {"price": "12e3"},
        {"price": "+INF"},
        {"price": [1]},
        {"bedrooms": "3"},
        {"bedrooms": 2.5},
        {"bedrooms": "-4\n"},
        {"livingArea": 3_000_000_000},
        {"zestimate": True},
        {"zestimate": {"a": 1}},
        {"isFeatured": "yes"},
        {"zipcode": 90001},
        {"timestamp": NEW_YEAR_MS // 1000},
        {"timestamp": NEW_YEAR_MS * 1000 + 7},
        {"timestamp": -1},
        {"timestamp": 0},
        {"timestamp": 10**17},
        {"timestamp": 1.5},
        {"timestamp": "2024-01-01T00:00:00.000001Z"},
        {"timestamp": "2023-02-29T00:00:00Z"},
        {"timestamp": "2024-01-01T24:00:00Z"},
        {"timestamp": "1969-12-31T23:59:59.9995Z"},
        {"timestamp": str(NEW_YEAR_MS)},
        {"City": "Other"},
        {"listingSubType": {"is_FSBA": True}},
        {"_damage": "x"},
        {"_reached_end": 1},
        {"": None},
        {"naïve key": []},
    )
    MISSPELT_CITIES = (None, "", " alder bay ", "Pen\u0303a Alta", "\tAlder Bay")
    OPEN_HOUSES = (
        None,
        "Sat. 4pm-6pm",
        "Sun. 12am-12pm",
        "Mon. 9pm-5pm",
        "Tue. 5pm-5pm",
        "Wed. 11am-1pm",
        "Sat. 12pm-1pm",
        "sat. 4pm-6pm",
        "Sat. 04pm-6pm",
        "Sat. 7pm-6pm\n",
        "x 11pm-10pm",
    )

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def instant(self) -> datetime:
        """Sample a timestamp from a few days around two week boundaries, often on a window edge."""
        day = self.choice((-8, -2, -1, -1, 0, 0, 0, 1, 6, 7))
        seconds = self.choice((0, 600, 3600, 7200, 14400, 86280)) + self.choice(
            (0, 0, 30, 60, 90)
        )
        return utc_time(day * 86400 + seconds) + timedelta(
            microseconds=self.mostly(0, -1, 1, 999, 1000)
        )

    def listing(self) -> dict:
        city = self.choice([CITIES[0], *CITIES[:4]])
        bedrooms = self.randint(1, 3)
        home_id = self.randint(1, 400)
        street = f"{home_id} Oak  St"
        price = self.choice(
            (400_000, 655_400, 950_000, 1_000_000, 3_000_000, 3_000_001, 9_000_000)
        )
        zpid = str(19_000_000 + self.choice((0, home_id, home_id)))
        lat, lon = (
            city[axis] + self.uniform(-0.03, 0.03) for axis in ("latitude", "longitude")
        )
        estimate = price * self.choice((95, 100, 105, 110)) // 100
        area = bedrooms * self.choice((400, 650, 800))
        broker = f"B{self.choice((0, 0, *range(8)))}"
        return {
            "zpid": self.mostly(zpid, None, "", "007", "é"),
            "home_status": "FOR_SALE",
            "street_address": self.mostly(street, None, ""),
            "address": self.mostly(
                f"{self.choice((0, home_id, home_id))} Oak St", None, "", "p/1"
            ),
            "img_src": self.mostly(f"p/{self.randint(1, 3000)}", None, ""),
            "city": self.mostly(city["city"], *self.MISSPELT_CITIES),
            "zipcode": self.mostly(city["zipcode"], None, "90001-1234", "9"),
            "latitude": self.mostly(lat, None, math.nan, 0.0, -0.0, 90.0, 91.0, 34.05),
            "longitude": self.mostly(lon, None, math.inf, 0.0, -180.0, -118.0),
            "home_type": self.mostly(self.choice(HOME_TYPES[:2]), None, "", "condo"),
            "price": float(
                self.mostly(price, 0, -5, 0.5, 1e8, 1e11, 1e30, math.nan, math.inf)
            ),
            "zestimate": self.mostly(estimate, None, 0, INT_MAX),
            "rent_zestimate": self.mostly(int(price * 0.004), None, 1),
            "tax_assessed_value": self.mostly(int(price * 0.7), None),
            "lot_area_value": self.mostly(0.25, None, 43560.0, math.nan, 0.0, -0.0),
            "lot_area_unit": self.mostly("acres", None, "sqft", "Acres"),
            "bedrooms": self.mostly(bedrooms, None, 0, 13, INT_MAX, -INT_MAX - 1),
            "bathrooms": self.mostly(bedrooms + 2, None, 0, INT_MAX),
            "living_area": self.mostly(area, None, 0, 1, INT_MAX),
            "days_on_site": self.choice((None, -1, 0, 29, 30, 90, 179, 180, INT_MAX)),
            "broker_name": self.mostly(broker, None, 'A "q"\n🏠', "ｚ"),
            "price_change": self.choice((None, 0, -5000, 7000, -INT_MAX - 1)),
            "date_price_changed": self.choice((None, NEW_YEAR_MS, NEW_YEAR_MS + 1, -1)),
            "open_house": self.choice(self.OPEN_HOUSES),
            "is_open_house": self.choice((None, True, False)),
            "has_image": self.choice((None, True, False)),
        }

    def event(self) -> dict:
        event_time = self.instant()
        delay = self.choice((0, 0, 60, 60.001, -60, -60.001, 3600, 86400, 6 * 86400))
        return {
            **self.listing(),
            "event_time": self.mostly(
                event_time,
                None,
                event_time,
                event_time,
                datetime(1970, 1, 20, tzinfo=UTC),
            ),
            "arrived_at": event_time + timedelta(seconds=delay),
        }

    def draft(self) -> dict:
        return {
            **self.listing(),
            "created_at": self.instant(),
            "zpid": self.mostly(
                self.randint(19_000_000, 19_000_050), None, 0, -3, 2**63 - 1
            ),
            "price": self.mostly(655_400, None, -655_400, 2**63 - 1, 4_000_000_000),
            "estimate_factor": self.mostly(1.05, None, math.nan, math.inf, 1e300),
            "change_rate": self.choice((None, -0.033, 0.0)),
        }

    def content(self) -> bytes | None:
        if self.random() < 0.08:
            return self.choice(self.UNREADABLE)
        listing = self.listing()
        listing["event_time"] = math.floor(self.instant().timestamp() * 1000)
        non_finite_strings = {"nan": "NaN", "inf": "Infinity"}
        values = {field.key: listing.get(field.column) for field in FIELDS}
        record = {
            key: non_finite_strings.get(repr(value), value)
            for key, value in values.items()
        }
        if self.random() < 0.04:
            record[self.choice(("City", "CITY"))] = record.pop("city")
        if self.random() < 0.25:
            record.update(self.choice(self.MISTYPED))
        return json.dumps(record, ensure_ascii=self.random() < 0.5).encode()

    def messages(self, count: int) -> list[dict]:
        payloads = [self.content() for _ in range(count)]
        payloads += (
            self.sample(payloads, 40) + [payload(0, city="Alder Bay", zpid=1)] * 30
        )
        offsets = {0: 65_500, 1: 0, 7: 5}
        rows = []
        for content in payloads:
            partition = self.choice((0, 0, 1, 7))
            offsets[partition] += self.mostly(1, 2, 3, 200_000)
            position = {"msg_partition": partition, "msg_offset": offsets[partition]}
            rows.append({**position, "arrived_at": self.instant(), "payload": content})
        return rows

    def lines(self, messages: list[dict], count: int) -> list[dict]:
        payloads = [message["payload"] for message in messages]
        rows = []
        for i in range(count):
            content = self.choice(
                (self.content(), self.choice(payloads[-90:]), self.choice(payloads))
            )
            text = (
                (content or b"")
                .decode(errors="replace")
                .replace("\n", "")
                .replace("\r", "")
            )
            valid_date = self.choice(("2023/11/30", "2023/12/1"))
            partition_date = self.mostly(valid_date, "2023/2/30", "x", "2024/1/1/2")
            path = f"/raw/{partition_date}/listings.{self.randint(1, 30)}.json"
            rows.append({"file_path": path, "line_no": i + 1, "line": text})
        return rows

    def document(self) -> dict:
        start = self.instant().replace(second=0, microsecond=0)
        window = {"start_at": start, "end_at": start + timedelta(minutes=1)}
        partial_windows = ({**window, "start_at": None}, {"start_at": start})
        return {
            "indexed_at": utc_time(self.randint(0, 2)),
            "time_window": self.mostly(window, None, *partial_windows),
            "city": self.choice(("Alder Bay", "Alder Bay", "", "none", None)),
            "average_price": self.choice((None, math.nan, math.inf, 1.0, 2.0, 2.0)),
            "total_living_area": self.mostly(2**40, None),
            "average_zestimate": self.mostly(3.5, None),
            "total_bedrooms": self.mostly(4, None),
        }

    def commit(self) -> dict:
        return {
            "group_name": self.choice(("archiver", "Archiver", "monitor")),
            "msg_partition": self.choice((0, 1, 99)),
            "next_offset": self.choice((0, 65_501, 400_000, 2_000_000, 10**12)),
            "committed_at": utc_time(self.randint(0, 2)),
        }
