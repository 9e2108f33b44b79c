"""Labelled texts from which a classifier learns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled rows a classifier is fitted on.
SAMPLE_ROWS = 20_000


def labelled_sample(
    rows: DataFrame, labels: DataFrame, id_column: str, label: Column, text: Column, limit: int = SAMPLE_ROWS
) -> DataFrame:
    """(id, label, text) of at most ``limit`` rows that have a label, drawn by the hash of their id.

    The ids are few enough to reach every task, so texts stay where they are
    until all but the sample are gone.  Null texts count as empty.
    """
    marked = labels.select(F.col(f"`{id_column}`").alias("id"), label.cast("int").alias("label")).where(
        "id is not null and label is not null"
    )
    drawn = marked.orderBy(F.xxhash64("id"), "id", "label").limit(limit)
    texts = rows.select(F.col(f"`{id_column}`").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "id").select("id", "label", "text")
