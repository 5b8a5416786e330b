"""A size-limited sample of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityledger.functions.sql import aggregate
from cityledger.llm.frames import column, text_bytes
from cityledger.storage import ManagedTable


class LabelledSample(ManagedTable):
    """A deterministic sample of at most ``size`` documents labelled 0 or 1, selected by the hash of their integer id.

    ``documents`` has the columns ``id``, ``rank`` (the hash), ``label`` and ``text``. Null labels, null ids and
    documents with conflicting labels are excluded. Rows are deduplicated by id, keeping the text that sorts first.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str,
        text_column: str,
        label_column: str,
        size: int,
    ):
        join_key = column(id_column).cast("long").alias("id")
        texts = docs.select(join_key, text_bytes(text_column).alias("text"))
        labels = labels.select(
            join_key, column(label_column).cast("int").alias("label")
        )
        label_bounds = aggregate(
            labels.filter("label IN (0, 1)"),
            ["id"],
            label="min(label)",
            highest="max(label)",
        )
        valid_labels = label_bounds.filter("label = highest").join(
            texts.select("id"), "id", "semi"
        )
        super().__init__(
            valid_labels.selectExpr("id", "label", "xxhash64(id) AS rank")
            .orderBy("rank", "id")
            .limit(size)
        )
        self.documents = aggregate(
            texts.join(F.broadcast(self.frame), "id"),
            ["id", "rank", "label"],
            text="min(text)",
        )
