"""Helpers for decoding export lines from their source encoding."""

from __future__ import annotations

import codecs

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"


def codec_name(encoding: str) -> str:
    """Return the canonical Python codec name. Rejects encodings like UTF-16, since files are split on LF bytes."""
    try:
        if b"\n".decode(encoding, errors="replace") == "\n":
            return codecs.lookup(encoding).name
    except LookupError:
        raise ValueError(f"{encoding} is not a known text encoding") from None
    raise ValueError(f"{encoding} does not end lines as ASCII does")


def decoded(line: Column, encoding: str) -> Column:
    """Decode a line's raw bytes. Spark handles UTF-8 and Latin-1 natively; other encodings use an Arrow UDF."""
    codec = codec_name(encoding)
    if codec in ("utf-8", "utf-8-sig"):
        return line
    if codec == "iso8859-1":
        return F.decode(line.cast("binary"), "ISO-8859-1")

    def decode(lines: pa.Array) -> pa.Array:
        return pa.array(
            [
                raw_line.decode(codec, errors="replace")
                for raw_line in lines.to_pylist()
            ],
            pa.string(),
        )

    return F.arrow_udf(decode, "string")(line.cast("binary"))
