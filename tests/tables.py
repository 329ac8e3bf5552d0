"""Builders for small test tables. All names, licenses and malformed values are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lodgemart.schemas import (
    LISTING_EXPORT_SCHEMA,
    MONEY_TYPE,
    REVIEW_EXPORT_SCHEMA,
    TABLES,
)
from lodgemart.sources.csv_exports import BYTE_ORDER_MARK

Rows = list[dict]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(12, 2),
}


def write_file(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file using the table's schema. Missing columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, files: int = 1, **tables: Sequence[Mapping]) -> str:
    """Write every table, distributing rows round-robin across ``files`` part files. Omitted tables are empty."""
    for name in TABLES:
        for part in range(files):
            write_file(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                tables.get(name, [])[part::files],
            )
    return str(data_dir)


def make_staged_listing(
    row_id: int, load_date: date, listing_id: int | None, **overrides
) -> dict:
    """Build a valid ``raw_listings`` row with optional column overrides."""
    return {
        "row_id": row_id,
        "load_date": load_date,
        "id": listing_id,
        "name": "Loft",
        "host_id": 1,
        "host_name": "Ana",
        "neighbourhood_group": "North",
        "neighbourhood": "Docks",
        "latitude": 40.7,
        "longitude": -74.0,
        "room_type": "Private room",
        "price": "$150.00",
        "availability_365": 200,
        **overrides,
    }


def make_star_tables(
    snapshots: Sequence[Mapping], reviews: Sequence[tuple[int, date, date]] = ()
) -> dict[str, Rows]:
    """Build a valid star schema from denormalized snapshots and (listing ID, review date, load date) tuples."""
    scd_fields = {"effective_from": datetime(2020, 1, 1), "is_current": True}
    neighbourhoods = {}
    room_types = {}
    listings = {}
    hosts = {}
    facts = []
    for snapshot in snapshots:
        row = {
            "host_id": 1,
            "neighbourhood": "Docks",
            "room_type": "Tent",
            "load_date": date(2025, 1, 6),
            **snapshot,
        }
        listings[row["listing_id"]] = {
            **row,
            "listing_sk": row["listing_id"],
            **scd_fields,
        }
        hosts[row["host_id"]] = {**row, "host_sk": row["host_id"], **scd_fields}
        facts.append(
            {
                **row,
                "listing_sk": row["listing_id"],
                "host_sk": row["host_id"],
                "neighbourhood_sk": neighbourhoods.setdefault(
                    row["neighbourhood"], len(neighbourhoods)
                ),
                "room_type_sk": room_types.setdefault(
                    row["room_type"], len(room_types)
                ),
                "price": (
                    None
                    if row.get("price") is None
                    else round(Decimal(str(row["price"])), 2)
                ),
            }
        )
    return {
        "dim_date": [
            {"date_sk": day.toordinal(), "full_date": day}
            for day in {day for _, day, _ in reviews}
        ],
        "dim_room_type": [
            {"room_type_sk": key, "room_type": name} for name, key in room_types.items()
        ],
        "dim_neighbourhood": [
            {"neighbourhood_sk": key, "neighbourhood": name, **scd_fields}
            for name, key in neighbourhoods.items()
        ],
        "dim_host": list(hosts.values()),
        "dim_listing": list(listings.values()),
        "fact_listing_snapshots": facts,
        "fact_reviews": [
            {"listing_sk": key, "date_sk": day.toordinal(), "load_date": load_date}
            for key, day, load_date in reviews
        ],
    }


_STORED_LOADS = [
    date(2025, *day) for day in [(1, 6), (3, 31), (4, 1), (8, 4), (10, 2), (12, 1)]
]
_STAGED_LOADS = [
    date(2025, 12, 1),
    date(2026, 1, 5),
    date(2026, 1, 6),
    date(2026, 2, 10),
]
_TITLES = [
    "Loft",
    "LOFT",
    'Café, with "view"',
    "Two\nlines",
    "CR\r\nLF",
    "back\\slash",
    "Ünï 🌿",
    None,
]
_LICENSES = [
    "STR-1",
    "str 1",
    "Exempt",
    None,
    None,
    None,
    *[f"R-{number}" for number in range(60)],
]
_HOST_NAMES = ["Ana", "ana", "Bo", None]
_NEIGHBOURHOODS = ["Docks", "DOCKS", "Old Town", "Hill", "Łąka", None]
_NEIGHBOURHOOD_GROUPS = ["North", "north", "South", None]
_ROOM_TYPES = ["Entire home/apt", "Private room", "Unknown"]
_PRICES = [
    "$90.00",
    "90",
    "$1,250.00",
    " $100 ",
    "100.005",
    "$200",
    "500.004",
    "0",
    "-$5",
    "-0.004",
    "100000.004",
    "100000.005",
    "2.5E2",
    "1e400",
    "80.",
    ".5",
    "$99,999,999,999.99",
    "9999999999.995",
    "12d",
    "inf",
    "on request",
    "$",
    "",
    None,
]
_BAD_DATES = ["2025-02-30", "31/13/2024", "1677-12-31", "2025", "soon", " ", None]
_COORDINATES = [
    (48.1, 11.5),
    (48.1, 11.5),
    (-16.8, 179.999),
    (89.9995, 30.0),
    (0.0, 0.0),
]


class MessyDataGenerator:
    """Generate random tables that satisfy only the nullability and unique key constraints.

    The data includes duplicate IDs, skew (one listing and one host have a third of the rows), orphaned
    foreign keys, overlapping or multiple current SCD versions, coordinate drift below the tolerance,
    and locations at the antimeridian and a pole.
    """

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._listing_ids = [*range(-2, 140), 2**53 + 1, 2**53 + 2]
        self._days = [date(2023, 11, 1) + timedelta(days) for days in range(800)]

    def tables(self) -> dict[str, Rows]:
        """Generate all eleven tables, keyed by table name."""
        listings = self._listing_versions()
        hosts = self._host_versions()
        neighbourhoods = self._place_versions()
        date_keys = self._random.sample(range(1, 900), len(self._days))
        raw_listings = self._raw_listings(listings)
        raw_reviews = self._raw_reviews()
        return {
            "listing_files": self._files(
                raw_listings, list(LISTING_EXPORT_SCHEMA), only_here=date(2026, 3, 1)
            ),
            "review_files": self._files(
                raw_reviews, list(REVIEW_EXPORT_SCHEMA), only_here=date(2026, 3, 4)
            ),
            "raw_listings": raw_listings,
            "raw_reviews": raw_reviews,
            "dim_date": [
                {"date_sk": key, "full_date": day}
                for key, day in zip(date_keys, self._days)
            ],
            "dim_room_type": [
                {"room_type_sk": key, "room_type": name}
                for key, name in enumerate(_ROOM_TYPES, 1)
            ],
            "dim_neighbourhood": neighbourhoods,
            "dim_host": hosts,
            "dim_listing": listings,
            "fact_listing_snapshots": self._snapshots(
                len(listings), len(hosts), len(neighbourhoods)
            ),
            "fact_reviews": self._review_facts(len(listings), date_keys[0]),
        }

    def _pick(self, values: Sequence):
        return self._random.choice(values)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _skewed(self, values: Sequence):
        return values[0] if self._chance(1 / 3) else self._pick(values)

    def _key(self, max_key: int) -> int:
        return -7 if self._chance(0.03) else self._skewed(range(1, max_key + 1))

    def _padded(self, text: str | None) -> str | None:
        if self._chance(0.8):
            return text
        return (
            self._pick(["", " ", "nan"])
            if text is None
            else f"\N{IDEOGRAPHIC SPACE} {text}\t\xa0"
        )

    def _period(self) -> dict:
        start, end = (
            datetime.combine(
                self._pick(_STORED_LOADS), time(self._pick([0, 2, 12, 13]))
            )
            for _ in range(2)
        )
        is_current = self._chance(0.7)
        is_open = is_current != self._chance(0.1)
        return {
            "effective_from": start,
            "effective_to": None if is_open else end,
            "is_current": is_current,
        }

    def _position(self) -> dict:
        latitude, longitude = self._pick(_COORDINATES)
        if self._chance(0.8):
            latitude = latitude + self._random.gauss(0, 0.002)
            longitude = longitude + self._random.gauss(0, 0.002)
        longitude = (longitude + 180) % 360 - 180
        return {
            "latitude": self._pick([latitude] * 20 + [None, 91.0]),
            "longitude": self._pick([longitude] * 20 + [None, 180.0]),
        }

    def _counters(self) -> dict:
        return {
            "minimum_nights": self._pick([1, 2, 30, None]),
            "number_of_reviews": self._pick([0, 1, 3, 40, -1, None] * 20 + [2**31 - 1]),
            "reviews_per_month": self._pick([0.0, -0.0, 1.5, None]),
            "calculated_host_listings_count": self._pick([1, 1, 2, 3, None]),
            "availability_365": self._pick([0, 1, 200, 364, 365, 366, -1, None]),
            "number_of_reviews_ltm": self._pick([0, 1, 7, None]),
        }

    def _date_text(self) -> str | None:
        day = self._skewed(self._days[-150:] + [date(2026, 3, 1), date(2022, 2, 2)])
        unpadded = f" {day.year}-{day.month}-{day.day} "
        valid_dates = [
            f"{day}",
            f"{day}",
            unpadded,
            f"{day:%Y/%m/%d}",
            f"{day:%m/%d/%Y}",
            f"{day}T23:59:00",
        ]
        return self._pick(_BAD_DATES if self._chance(0.1) else valid_dates)

    def _listing_versions(self) -> Rows:
        ids = self._listing_ids[:120] + [
            self._skewed(self._listing_ids) for _ in range(100)
        ]
        return [
            {
                "listing_sk": key,
                "listing_id": listing_id,
                "name": self._pick(_TITLES),
                "license": self._pick(_LICENSES),
                **self._position(),
                **self._period(),
            }
            for key, listing_id in enumerate(ids, 1)
        ]

    def _host_versions(self) -> Rows:
        return [
            {
                "host_sk": key,
                "host_id": self._skewed(range(100)),
                "host_name": self._padded(self._pick(_HOST_NAMES)),
            }
            | self._period()
            for key in range(1, 161)
        ]

    def _place_versions(self) -> Rows:
        return [
            {
                "neighbourhood_sk": key,
                "neighbourhood": name,
                "neighbourhood_group": self._pick(_NEIGHBOURHOOD_GROUPS),
            }
            | self._period()
            for key, name in enumerate(_NEIGHBOURHOODS * 2, 1)
        ]

    def _review_facts(self, num_listings: int, valid_date_sk: int) -> Rows:
        rows = [
            {
                "listing_sk": self._key(num_listings),
                "date_sk": self._key(900),
                "load_date": self._pick(_STORED_LOADS),
            }
            for _ in range(2500)
        ]
        return [
            *rows,
            {
                "listing_sk": 1,
                "date_sk": valid_date_sk,
                "load_date": date(2025, 12, 24),
            },
        ]

    def _snapshots(
        self, num_listings: int, num_hosts: int, num_neighbourhoods: int
    ) -> Rows:
        common_prices = [
            None,
            "0",
            "-5",
            "85",
            "90",
            "99",
            "100",
            "115",
            "200",
            "200.01",
            "500",
            "5000",
        ]
        prices = common_prices * 30 + ["9999999999.99"]
        rows = []
        for listing_sk in [-7, *range(1, num_listings + 1)]:
            attrs = {}
            for load_date in _STORED_LOADS:
                price = self._pick(prices)
                sampled = {
                    "host_sk": self._key(num_hosts),
                    "neighbourhood_sk": self._key(num_neighbourhoods),
                    "room_type_sk": self._key(3),
                    "price": price and Decimal(price),
                    "last_review_date_sk": self._pick([None, self._key(900)]),
                }
                attrs = {
                    name: attrs.get(name, value) if self._chance(0.9) else value
                    for name, value in sampled.items()
                }
                if self._chance(0.85):
                    rows.append(
                        {
                            "listing_sk": listing_sk,
                            "load_date": load_date,
                            **attrs,
                            **self._counters(),
                        }
                    )
        return rows

    def _raw_listings(self, listing_versions: Rows) -> Rows:
        states = {version["listing_id"]: version for version in listing_versions}
        rows = []
        for row_id in sorted(self._random.sample(range(-50, 5000), 700)):
            listing_id = self._skewed(self._listing_ids + [None] * 5)
            state = states.get(listing_id)
            if state is None or self._chance(0.2):
                state = {
                    "name": self._pick(_TITLES),
                    "license": self._pick(_LICENSES),
                    **self._position(),
                }
            elif state["latitude"] is not None:
                state = {
                    **state,
                    "latitude": state["latitude"]
                    + self._pick([0, 0, 1e-11, 4e-10, 7e-10, -7e-10]),
                }
            states[listing_id] = state
            rows.append(
                {
                    "row_id": row_id,
                    "load_date": self._pick(_STAGED_LOADS),
                    "id": listing_id,
                    "name": self._padded(state["name"]),
                    "license": self._padded(state["license"]),
                    "latitude": state["latitude"],
                    "longitude": state["longitude"],
                    "host_id": self._skewed([*range(110), None, None, None]),
                    "host_name": self._padded(self._pick(_HOST_NAMES)),
                    "neighbourhood_group": self._padded(
                        self._pick(_NEIGHBOURHOOD_GROUPS)
                    ),
                    "neighbourhood": self._padded(self._skewed(_NEIGHBOURHOODS)),
                    "room_type": self._padded(
                        self._skewed([*_ROOM_TYPES, "Tent", None])
                    ),
                    "price": self._pick(_PRICES),
                    "last_review": self._date_text(),
                    **self._counters(),
                }
            )
        self._random.shuffle(rows)
        return [*rows, {"row_id": 6000, "load_date": date(2026, 1, 20), "id": None}]

    def _raw_reviews(self) -> Rows:
        ids = [*self._listing_ids, 900, 901, None, None]
        load_dates = [*_STAGED_LOADS, date(2026, 1, 1)]
        return [
            {
                "listing_id": self._skewed(ids),
                "date": self._date_text(),
                "load_date": self._pick(load_dates),
            }
            for _ in range(2000)
        ]

    def _files(self, rows: Rows, columns: list[str], only_here: date) -> Rows:
        load_dates = [date(2026, 3, 2), date(2026, 3, 3)] * 4 + [only_here]
        row_counts = [120, 90, 0, 1, 40, 30, 20, 10, 5]
        file_ids = self._random.sample(range(1, 30), len(load_dates))
        return [
            {
                "file_id": file_id,
                "load_date": load_date,
                "file_name": f"{file_id}.csv",
                "content": self._csv(self._random.sample(rows, row_count), columns),
            }
            for file_id, load_date, row_count in zip(file_ids, load_dates, row_counts)
        ]

    def _csv(self, rows: Rows, columns: list[str]) -> str:
        header = [
            name.upper() if self._chance(0.04) else name
            for name in columns
            if self._chance(0.95)
        ] + ["note"]
        self._random.shuffle(header)
        newline = self._pick(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=newline,
            quoting=self._pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for row in rows:
            fields = [self._field(row.get(name.lower())) for name in header]
            writer.writerow(fields[:-1] if self._chance(0.1) else fields)
            buffer.write(newline * self._chance(0.05))
        return self._pick(["", BYTE_ORDER_MARK]) + buffer.getvalue().removesuffix(
            self._pick(["", newline])
        )

    def _field(self, value) -> str:
        if value is None:
            return self._pick(["", "NA", "None", "#N/A N/A"])
        if isinstance(value, int) and self._chance(0.15):
            return self._pick([f"{value}.0", f" {value}.9", f"{value}0e-1", "many"])
        return str(value)
