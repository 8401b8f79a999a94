"""Prepare labelled training data for text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.columns import text_or_empty
from tierline.sources.scratch import Lookup


def labelled_texts(docs: DataFrame, labels: DataFrame, label: Column) -> DataFrame:
    """Return ``text`` and integer ``label`` for every labelled document.

    Rows with a null id, label or text are dropped. If an id has several labels, the maximum is used.
    """
    max_labels = (
        labels.select("doc_id", label.cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.filter(F.col("text").isNotNull()).select(
        "doc_id", text_or_empty("text").alias("text")
    )
    return texts.join(Lookup.of(max_labels).for_join(), "doc_id").drop("doc_id")
