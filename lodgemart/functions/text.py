"""Expressions for standardising free text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV fields.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

UNKNOWN_ROOM_TYPE = "Unknown"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes spaces."""
    # Trimming by a character set is slow, so skip it when both ends are printable ASCII.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def trimmed(text: Column) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty or ``nan``."""
    stripped = strip_whitespace(text)
    return F.when((stripped != "") & (stripped != "nan"), stripped)


def null_if_missing(field: Column) -> Column:
    """Replace exact matches of a missing-value marker with null, without trimming first."""
    return F.when(~field.isin(*MISSING_MARKERS), field)


def lower_case(text: Column) -> Column:
    """Convert text to lower case using locale-independent Unicode rules."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def normalize_license(license_text: Column) -> Column:
    """Return a license's ASCII letters and digits in upper case, or null if it has no digit (e.g. ``Exempt``)."""
    return F.when(
        license_text.rlike("[0-9]"),
        F.upper(F.regexp_replace(license_text, "[^A-Za-z0-9]+", "")),
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, in input order, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )
