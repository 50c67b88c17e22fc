"""Telling rows apart where document ids repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def with_row_numbers(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, bool]:
    """``docs`` with a ``row`` that is unique and ascends with the id; whether ids repeat.

    Usually ids are unique and serve as ``row`` themselves; finding that out reads
    only the ids.  Otherwise rows are numbered in the order of id and text.  A row
    without an id has no number.  A column named ``row`` is replaced.
    """
    number = F.col(id_column).cast("long")
    ids = docs.select(number.alias("id")).where("id is not null")
    if ids.groupBy("id").count().where("count > 1").isEmpty():
        return docs.withColumn("row", number), False
    order = [F.col(id_column), F.col(text_column)]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    number = F.when(F.col(id_column).isNotNull(), F.monotonically_increasing_id())
    # Stored, since a task that ran again could number its rows differently.
    return stored(ordered.withColumn("row", number), "numbered"), True
