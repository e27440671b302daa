"""Conforming raw rows to a declared table: types, comments and defaults.

Columns present in the input keep their values, explicit NULLs included,
cast to the declared type. Columns the input lacks take the table's default:
a literal, the load time, a fresh UUID or the next serial key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretide.model import TableSpec
from caretide.operators.keys import consecutive_ids


def conform_table(df: DataFrame, spec: TableSpec, as_of: dt.datetime, first_serial: int = 1) -> DataFrame:
    """Cast ``df`` to ``spec``'s columns in declared order, filling defaults for absent columns.

    No row is added, dropped or otherwise changed; bad values are left for
    the integrity checks. Declared column comments are attached as field
    metadata, which Parquet keeps on write.
    """
    present = set(df.columns)
    serial_needed = any(c.name not in present and c.default == "serial" for c in spec.columns)
    if serial_needed:
        df = consecutive_ids(df, [F.asc_nulls_last(c) for c in df.columns], first_serial, "_serial")
    cols = []
    for c in spec.columns:
        meta = {"comment": c.comment} if c.comment else {}
        if c.name in present:
            expr = F.col(c.name).cast(c.dtype)
        elif c.default == "uuid":
            expr = F.expr("uuid()")
        elif c.default == "now":
            expr = F.lit(as_of).cast(c.dtype)
        elif c.default == "serial":
            expr = F.col("_serial")
        else:
            expr = F.lit(c.default).cast(c.dtype)
        cols.append(expr.alias(c.name, metadata=meta))
    return df.select(*cols)
