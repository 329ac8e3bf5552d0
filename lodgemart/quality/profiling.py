"""Profile staged listings to detect malformed exports before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.parsing import checked_price, price_value
from lodgemart.functions.text import trimmed
from lodgemart.operators.joins import computed_once
from lodgemart.schemas import LISTING_EXPORT_SCHEMA
from lodgemart.sources.tables import read_table

# The value column used for each data type. Ids get their own, as large ones would lose precision as doubles.
_SLOT_OF_TYPE = {
    "string": "text",
    "bigint": "identifier",
    "int": "amount",
    "double": "amount",
}


def listing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null, exact distinct and blank counts, max length and min/max per load and export column.

    All columns are profiled in one pass, using their value counts.
    """
    value_cols = list(dict.fromkeys(_SLOT_OF_TYPE.values()))
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[
                (
                    F.col(name) if value_col == _SLOT_OF_TYPE[dtype] else F.lit(None)
                ).alias(value_col)
                for value_col in value_cols
            ],
        )
        for name, dtype in LISTING_EXPORT_SCHEMA.items()
    ]
    value_counts = (
        read_table(spark, data_dir, "raw_listings")
        .select("load_date", F.inline(F.array(column_structs)))
        .groupBy("load_date", "column_name", *value_cols)
        .count()
    )

    text, row_count = F.col("text"), F.col("count")
    is_null = text.isNull() & F.col("identifier").isNull() & F.col("amount").isNull()
    is_text_column = F.col("column_name").isin(
        [name for name, dtype in LISTING_EXPORT_SCHEMA.items() if dtype == "string"]
    )
    blank_count = F.sum(
        F.when(text.isNotNull() & trimmed(text).isNull(), row_count).otherwise(0)
    )
    return value_counts.groupBy("load_date", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.when(is_text_column, blank_count).alias("blank_count"),
        F.max(F.length(text)).alias("max_length"),
        F.min("amount").alias("min_value"),
        F.max("amount").alias("max_value"),
    )


def price_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price strings that cannot be parsed, or that validation and cleaning parse differently.

    Cleaning keeps the unrounded number; validation rounds to cents and rejects exponents and very large amounts.
    The ``verdict`` column is ``unreadable``, ``cleaning_only`` or ``rounded``.
    """
    cleaned_price = F.col("price_value")
    validated_price = F.col("checked_price")
    verdict = (
        F.when(cleaned_price.isNull(), "unreadable")
        .when(validated_price.isNull(), "cleaning_only")
        .when(validated_price.cast("double") != cleaned_price, "rounded")
    )
    return (
        read_table(spark, data_dir, "raw_listings")
        .filter(F.col("price").isNotNull())
        .groupBy("price")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "price_value": price_value(F.col("price")),
                "checked_price": checked_price(F.col("price")),
            }
        )
        .select(
            "price",
            cleaned_price,
            validated_price,
            verdict.alias("verdict"),
            "row_count",
        )
        .transform(computed_once, "verdict")
        .filter(F.col("verdict").isNotNull())
    )
