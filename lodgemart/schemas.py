"""Column names and types for the exports, staging tables and star schema."""

from __future__ import annotations

Columns = dict[str, str]

MONEY_TYPE = "decimal(12,2)"

# The columns of the two exports, in file order, with the types that the staged strings are cast to.
# Prices and dates remain strings until cleaning, because validation checks their raw values.
LISTING_EXPORT_SCHEMA: Columns = {
    "id": "bigint",
    "name": "string",
    "host_id": "bigint",
    "host_name": "string",
    "neighbourhood_group": "string",
    "neighbourhood": "string",
    "latitude": "double",
    "longitude": "double",
    "room_type": "string",
    "price": "string",
    "minimum_nights": "int",
    "number_of_reviews": "int",
    "last_review": "string",
    "reviews_per_month": "double",
    "calculated_host_listings_count": "int",
    "availability_365": "int",
    "number_of_reviews_ltm": "int",
    "license": "string",
}
REVIEW_EXPORT_SCHEMA: Columns = {"listing_id": "bigint", "date": "string"}

# The order in which staged listing rows are applied.
FILE_ORDER = ("load_date", "row_id")

_ARCHIVED_FILE_SCHEMA: Columns = {
    "file_id": "bigint",
    "load_date": "date",
    "file_name": "string",
    "content": "string",
}
_VALIDITY_COLUMNS: Columns = {
    "effective_from": "timestamp_ntz",
    "effective_to": "timestamp_ntz",
    "is_current": "boolean",
}

# Base columns present in every copy of the star schema. The loader also writes derived columns.
STAR_TABLES: dict[str, Columns] = {
    "dim_date": {"date_sk": "bigint", "full_date": "date"},
    "dim_room_type": {"room_type_sk": "bigint", "room_type": "string"},
    "dim_neighbourhood": {
        "neighbourhood_sk": "bigint",
        "neighbourhood": "string",
        "neighbourhood_group": "string",
        **_VALIDITY_COLUMNS,
    },
    "dim_host": {
        "host_sk": "bigint",
        "host_id": "bigint",
        "host_name": "string",
        **_VALIDITY_COLUMNS,
    },
    "dim_listing": {
        "listing_sk": "bigint",
        "listing_id": "bigint",
        "name": "string",
        "latitude": "double",
        "longitude": "double",
        "license": "string",
        **_VALIDITY_COLUMNS,
    },
    "fact_listing_snapshots": {
        "listing_sk": "bigint",
        "host_sk": "bigint",
        "neighbourhood_sk": "bigint",
        "room_type_sk": "bigint",
        "price": MONEY_TYPE,
        "minimum_nights": "int",
        "number_of_reviews": "int",
        "last_review_date_sk": "bigint",
        "reviews_per_month": "double",
        "calculated_host_listings_count": "int",
        "availability_365": "int",
        "number_of_reviews_ltm": "int",
        "load_date": "date",
    },
    "fact_reviews": {"listing_sk": "bigint", "date_sk": "bigint", "load_date": "date"},
}
DIMENSIONS = tuple(name for name in STAR_TABLES if name.startswith("dim_"))
# The dimension table referenced by each foreign key in the fact tables.
DIMENSION_BY_FOREIGN_KEY = {
    "date_sk": "dim_date",
    "last_review_date_sk": "dim_date",
    "room_type_sk": "dim_room_type",
    "neighbourhood_sk": "dim_neighbourhood",
    "host_sk": "dim_host",
    "listing_sk": "dim_listing",
}

TABLES: dict[str, Columns] = {
    "listing_files": _ARCHIVED_FILE_SCHEMA,
    "review_files": _ARCHIVED_FILE_SCHEMA,
    "raw_listings": {"row_id": "bigint", "load_date": "date", **LISTING_EXPORT_SCHEMA},
    "raw_reviews": {**REVIEW_EXPORT_SCHEMA, "load_date": "date"},
    **STAR_TABLES,
}


def get_foreign_keys(fact_table: str) -> dict[str, str]:
    """Map each foreign key of a fact table to the dimension it references."""
    return {
        key: dimension
        for key, dimension in DIMENSION_BY_FOREIGN_KEY.items()
        if key in STAR_TABLES[fact_table]
    }


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for a Spark reader."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
