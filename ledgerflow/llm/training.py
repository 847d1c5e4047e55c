"""Bounded, repeatable samples of labelled texts to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.groups import stored


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, use: Column, rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``label`` (0 or 1) and whole ``text`` of up to ``rows`` labelled rows, stored so that fits can read them repeatedly.

    Rows are drawn by a hash of the id among those that ``use``, a condition on
    ``labels``, admits; a NULL id, label or text is no example.  Only the drawn
    ids, a table of bounded size, go to the scan of the texts.
    """
    known = labels.filter(use & F.col(id_col).isNotNull() & F.col(label).isNotNull())
    drawn = known.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).distinct().orderBy(
        F.xxhash64("id"), "id", "label").limit(rows)
    texts = docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return stored(texts.join(F.broadcast(drawn), "id").select("label", "text"), "examples")
