"""Compare consecutive loads, regardless of the interval between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def load_sequence(df: DataFrame) -> DataFrame:
    """Return each distinct ``load_date`` with its ``previous_load_date``, ``next_load_date`` and ``loads_ago``.

    There is at most one load per calendar day, so the sequence is safe to hold in an array and broadcast.
    """
    dates, index = F.col("dates"), F.col("index")
    sequence = (
        df.select("load_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("load_date"), asc=False).alias("dates"))
        .select(dates, F.posexplode(dates).alias("index", "load_date"))
        .select(
            "load_date",
            F.get(dates, index + 1).alias("previous_load_date"),
            F.get(dates, index - 1).alias("next_load_date"),
            index.alias("loads_ago"),
        )
    )
    return F.broadcast(sequence)


def compute_load_transitions(df: DataFrame, key: str, loads: DataFrame) -> DataFrame:
    """Return each key's before and after state across consecutive loads.

    ``df`` must have at most one row per key and ``load_date``, which bounds the window size. The result
    has a row for each key present in a load or the previous one: the key, ``load_date``,
    ``previous_load_date``, and the other columns as structs ``before`` and ``after``, null where the key
    is absent. No rows are emitted for the first load.
    """
    state = F.struct(*[name for name in df.columns if name not in (key, "load_date")])
    key_window = Window.partitionBy(key).orderBy("load_date")
    states = df.join(loads, "load_date").withColumns(
        {
            "state": state,
            "earlier": F.when(
                F.lag("load_date").over(key_window) == F.col("previous_load_date"),
                F.lag(state).over(key_window),
            ),
            "leaves": ~F.lead("load_date")
            .over(key_window)
            .eqNullSafe(F.col("next_load_date")),
        }
    )
    upsert_event = F.struct(
        "load_date",
        "previous_load_date",
        F.col("earlier").alias("before"),
        F.col("state").alias("after"),
    )
    delete_event = F.struct(
        F.col("next_load_date").alias("load_date"),
        F.col("load_date").alias("previous_load_date"),
        F.col("state").alias("before"),
        F.lit(None).alias("after"),
    )
    transitions = states.select(
        key, F.inline(F.array(upsert_event, F.when(F.col("leaves"), delete_event)))
    )
    return transitions.filter(F.col("previous_load_date").isNotNull())
