"""Bounded samples of labelled texts to train classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts with label 0 and 1, up to ``per_class`` labelled keys of each, as ``text`` and ``label``.

    Keys are picked by their hash, so reruns pick the same ones. Only rows where ``usable``, a
    condition on the key, holds are looked at. Null labels and null texts are left out.
    """
    usable_labels = labels.where(usable).select(key, F.col(label).cast("int").alias("label")).distinct()
    by_hash = [F.xxhash64(key), F.col(key)]
    picked = usable_labels.where("label = 0").orderBy(*by_hash).limit(per_class).union(
        usable_labels.where("label = 1").orderBy(*by_hash).limit(per_class))
    return (
        docs.select(key, F.col(text).alias("text")).join(F.broadcast(picked), key)
        .where("text is not null").select("text", "label")
    )
