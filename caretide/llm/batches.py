"""Running a numpy function over a text column, batch by batch, on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def map_texts(docs: DataFrame, text: str, added: str, compute: Callable[[pa.Array], list[pa.Array]],
              keep_text: bool = True) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes of each batch's text column.

    ``added`` describes those columns as DDL. Input columns of the same names are replaced.
    Without ``keep_text`` the text itself does not travel back to the JVM.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in docs.schema.fields if f.name not in new.names and (keep_text or f.name != text)]
    names = [f.name for f in kept]
    source = docs.select(*dict.fromkeys([*names, text]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(n) for n in names] + compute(batch.column(text))
            yield pa.RecordBatch.from_arrays(columns, names + new.names)

    return source.mapInArrow(run, T.StructType(kept + new.fields))
