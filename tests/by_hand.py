"""Plain Python reference implementations of the parsing rules, used to verify the Spark code."""

from __future__ import annotations

import csv
import io
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from lodgemart.functions.text import MISSING_MARKERS, WHITE_SPACE
from lodgemart.sources.csv_exports import BYTE_ORDER_MARK


def trimmed(text: str | None) -> str | None:
    stripped = (text or "").strip(WHITE_SPACE)
    return None if stripped in ("", "nan") else stripped


def parse_decimal(text: str | None) -> Decimal | None:
    stripped = trimmed(text) or ""
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
    )
    return Decimal(stripped) if is_number and math.isfinite(float(stripped)) else None


def number(text: str | None) -> float | None:
    value = parse_decimal(text)
    return None if value is None else float(value)


def integer(text: str | None, bits: int = 64) -> int | None:
    value = parse_decimal(text)
    return (
        int(value)
        if value is not None and -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1)
        else None
    )


def price_value(text: str | None) -> float | None:
    return number(re.sub("[$,]", "", text or ""))


def cents_price(text: str | None) -> Decimal | None:
    value = parse_decimal(re.sub("[$,]", "", text or ""))
    if value is None or value.copy_abs() >= Decimal("9999999999.995"):
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def price_tier(price: float | None) -> str:
    if price is None or price < 0:
        return "unknown"
    return ["budget", "mid", "premium", "luxury"][
        sum(price > bound for bound in (100, 200, 500))
    ]


def date_value(text: str | None) -> date | None:
    date_text = re.sub(
        r"\A(\d+-\d+-\d+)[ T]\d\d:\d\d:\d\d\Z", r"\1", trimmed(text) or ""
    )
    if not re.fullmatch(r"[0-9/-]+", date_text):
        return None
    for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y"):
        try:
            parsed = datetime.strptime(date_text, date_format).date()
        except ValueError:
            continue
        return parsed if 1678 <= parsed.year <= 2261 else None
    return None


def iter_export_records(
    files: Sequence[Mapping], columns: Sequence[str]
) -> Iterator[dict]:
    """Yield the records of archived CSV files in order, with ``load_date``, ``file_id`` and ``row_num``."""
    row_counts: dict[date, int] = {}
    for file in sorted(files, key=lambda file: file["file_id"]):
        load_date, text = file["load_date"], io.StringIO(
            file["content"].removeprefix(BYTE_ORDER_MARK), newline=""
        )
        header, *records = [fields for fields in csv.reader(text) if fields] or [[]]
        for fields in records:
            row_counts[load_date] = row_counts.get(load_date, 0) + 1
            non_null_values = {
                name: value
                for name, value in zip(header, fields)
                if value not in MISSING_MARKERS
            }
            metadata = {
                "load_date": load_date,
                "file_id": file["file_id"],
                "row_num": row_counts[load_date],
            }
            yield metadata | {name: non_null_values.get(name) for name in columns}


def distance_m(point1: Sequence[float], point2: Sequence[float]) -> float:
    (lat1, lon1), (lat2, lon2) = map(math.radians, point1), map(math.radians, point2)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine)))


def components(edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for edge in edges for node in edge}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
