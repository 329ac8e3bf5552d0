"""Edge-case texts and small DataFrames for testing the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    " leading",
    "trailing  ",
    "two  spaces\n\n\nand \n lines\r\n",
    "it's they'LL'd",
    "ΟΔΟΣ İstanbul ẞ",
    "é ́ é",
    "no  break  　 wide\u0085 x",
    "🌿👩‍👩‍👧 漢字かな",
    "\x00 \x1c \x7f",
    "x<|endoftext|> y <|startoftext|><|ENDOFTEXT|>",
    "12 345.6, 7×8",
    "▁ ▁▁ a▁ b",
    "a" * 301,
    "ab" * 200 + " aaa",
]


def random_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short random strings from fragments that exercise tokenizer edge cases."""
    rng = random.Random(seed)
    fragments = [
        *"  \n\n\t.,'aabeÉß×1  ́",
        "'s",
        "the",
        " The",
        "ing",
        "<|endoftext|>",
        "🌿",
        "Σ",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def random_words(
    word_count: int, seed: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate space-separated words of one to four random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with ``extra_columns`` set to ``theirs`` to test name collisions."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .select("*", *[F.lit("theirs").alias(name) for name in extra_columns])
    )
