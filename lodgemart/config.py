"""Path and business threshold settings. The report documentation assumes these defaults."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass

from lodgemart.sources.encodings import UTF_8, codec_name

Bounds = tuple[float, float]


@dataclass(frozen=True)
class QualityRules:
    """Data quality rules for exports. All ranges are inclusive."""

    price: Bounds = (0, 100_000)
    latitude: Bounds = (-90, 90)
    longitude: Bounds = (-180, 180)
    availability: Bounds = (0, 365)
    required_listing_columns: tuple[str, ...] = (
        "id",
        "host_id",
        "neighbourhood",
        "room_type",
    )
    required_review_columns: tuple[str, ...] = ("listing_id", "date")

    def __post_init__(self) -> None:
        for name, (low, high) in self.ranges().items():
            if low > high:
                raise ValueError(f"the {name} range {low}..{high} is empty")

    def ranges(self) -> dict[str, Bounds]:
        """Return the valid ranges keyed by field name."""
        return {
            name: getattr(self, name)
            for name in ("price", "latitude", "longitude", "availability")
        }


@dataclass(frozen=True)
class PriceTiers:
    """Inclusive upper bounds on the nightly price of each tier. Prices above ``premium`` are luxury."""

    budget: float = 100
    mid: float = 200
    premium: float = 500

    def __post_init__(self) -> None:
        if not 0 <= self.budget <= self.mid <= self.premium:
            raise ValueError(f"tier bounds must rise from budget to premium: {self}")


# A price is fair if it deviates from the market average by less than this percentage.
FAIR_BAND_PCT = 15.0


@dataclass(frozen=True)
class Paths:
    """Input and output paths for the daily job.

    An export path is a CSV file, a directory of CSV files, or a landing directory with one
    ``load_date=<day>`` partition per load.
    """

    listings: str | None = None
    reviews: str | None = None
    output: str | None = None


@dataclass(frozen=True)
class Settings:
    """Settings for the end-to-end jobs."""

    quality: QualityRules = QualityRules()
    tiers: PriceTiers = PriceTiers()
    fair_band_pct: float = FAIR_BAND_PCT
    paths: Paths = Paths()
    encoding: str = UTF_8

    def __post_init__(self) -> None:
        codec_name(self.encoding)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Read settings from TOML. Omitted keys keep their defaults; unknown keys raise an error."""
        values = tomllib.loads(text)
        quality = {
            name: tuple(value) for name, value in values.pop("quality", {}).items()
        }
        tiers = values.pop("tiers", {})
        paths = values.pop("paths", {})
        return cls(
            quality=QualityRules(**quality),
            tiers=PriceTiers(**tiers),
            paths=Paths(**paths),
            **values,
        )
