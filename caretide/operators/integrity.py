"""Table rules of the two models, enforced as whole-table Spark jobs.

A database enforces NOT NULL, length limits, value lists, unique keys and
references row by row on write; Parquet enforces none of them. Each check
here scans whole tables and returns one row per violation, with the row's id
as text so clinical (UUID) and task (integer) keys share one column.

Scale notes: uniqueness and reference checks first reduce the checked
column to its distinct values (map-side partial aggregation), find the bad
values among those, and only then pick out the offending rows with a semi
join against that (usually small) set of bad values. A value shared by a
large share of all rows is therefore counted in pieces on every map task and
never gathered into one task just to be counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretide.functions.columns import id_text, trimmed_length
from caretide.model import (
    ASSIGNMENT_OPEN_START,
    MODEL_TABLES,
    TableSpec,
)

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_id"]
ASSIGNMENT_START_KEY = "task_id,person_id,assigned_from_or_1900"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _labels(pairs: list[tuple[Column, Column]]) -> Column:
    """An array of the labels whose condition holds, for one explode per scan."""
    return F.array_compact(F.array(*[F.when(cond, label) for cond, label in pairs]))


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NULLs in required columns: (table_name, column_name, row_id), one scan of the table."""
    labels = _labels([(F.col(c).isNull(), F.lit(c)) for c in spec.required])
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.explode(labels).alias("column_name"),
        id_text("id").alias("row_id"),
    )


def length_violations(df: DataFrame, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    """Text longer than its limit, counted in characters with trailing spaces dropped."""
    limits = {c: n for c, n in spec.length_limits.items() if columns is None or c in columns}
    if not limits:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, row_id string, length int"
        )
    found = F.array_compact(F.array(*[
        F.when(trimmed_length(c) > n, F.struct(F.lit(c).alias("c"), trimmed_length(c).alias("n")))
        for c, n in limits.items()
    ]))
    return df.select(id_text("id").alias("row_id"), F.explode(found).alias("_v")).select(
        F.lit(spec.name).alias("table_name"),
        F.col("_v.c").alias("column_name"),
        "row_id",
        F.col("_v.n").cast("int").alias("length"),
    )


def value_list_violations(df: DataFrame, spec: TableSpec, lists: dict[str, tuple[str, ...]]) -> DataFrame:
    """Non-NULL values outside their list, compared exactly: (table_name, column_name, row_id, value)."""
    found = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), F.struct(F.lit(c).alias("c"), F.col(c).alias("v")))
        for c, values in lists.items()
    ]))
    return df.select(id_text("id").alias("row_id"), F.explode(found).alias("_v")).select(
        F.lit(spec.name).alias("table_name"), F.col("_v.c").alias("column_name"), "row_id",
        F.col("_v.v").alias("value"),
    )


def domain_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values outside the enforced value lists of the table."""
    return value_list_violations(df, spec, spec.domains)


def documented_value_warnings(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values outside the lists the clinical schema documents but does not enforce."""
    return value_list_violations(df, spec, spec.documented_values)


def duplicate_key_rows(df: DataFrame, key: list[Column], key_names: list[str]) -> DataFrame:
    """Rows whose key value (no NULL part) occurs in two or more rows.

    Counting happens per distinct key with partial aggregation; the repeated
    keys are then matched back to their rows with a semi join.
    """
    keyed = df.select("*", *[k.alias(n) for k, n in zip(key, key_names)])
    complete = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in key_names])
    keyed = keyed.where(complete)
    repeated = keyed.groupBy(*key_names).count().where(F.col("count") > 1).drop("count")
    return keyed.join(repeated, key_names, "left_semi")


def unique_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows sharing a primary or unique key value: (table_name, key_name, row_id)."""
    frames = []
    for key in spec.unique_keys:
        names = [f"_k{i}" for i in range(len(key))]
        rows = duplicate_key_rows(df, [F.col(c) for c in key], names)
        frames.append(rows.select(
            F.lit(spec.name).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
            id_text("id").alias("row_id"),
        ))
    return union_all(frames)


def assignment_start_duplicates(assignment: DataFrame) -> DataFrame:
    """Assignments repeating (task, person, start), a missing start read as 1900-01-01."""
    key = [F.col("task_id"), F.col("person_id"),
           F.coalesce(F.col("assigned_from"), F.lit(ASSIGNMENT_OPEN_START).cast("date"))]
    rows = duplicate_key_rows(assignment, key, ["_k0", "_k1", "_k2"])
    return rows.select("id", "task_id", "person_id", "assigned_from")


def missing_references(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent id.

    The distinct referenced values are anti-joined with the parent ids first;
    only the (typically few) missing values are joined back to the rows.
    """
    values = child.where(F.col(column).isNotNull()).select(F.col(column).alias("_v")).distinct()
    missing = values.join(parent.select(F.col("id").alias("_v")).distinct(), "_v", "left_anti")
    return child.join(missing, child[column] == missing["_v"], "left_semi")


def foreign_key_violations(tables: dict[str, DataFrame], specs: list[TableSpec] | None = None,
                           columns: set[tuple[str, str]] | None = None) -> DataFrame:
    """(table_name, column_name, row_id, missing_value) for references with no parent row."""
    frames = []
    for spec in specs or MODEL_TABLES:
        for ref in spec.references:
            if columns is not None and (spec.name, ref.column) not in columns:
                continue
            rows = missing_references(tables[spec.name], ref.column, tables[ref.parent])
            frames.append(rows.select(
                F.lit(spec.name).alias("table_name"), F.lit(ref.column).alias("column_name"),
                id_text("id").alias("row_id"), id_text(ref.column).alias("missing_value"),
            ))
    return union_all(frames)


# ---------------------------------------------------------------------------
# Whole-model checks


def check_not_null(tables: dict[str, DataFrame], specs=MODEL_TABLES) -> DataFrame:
    return union_all([not_null_violations(tables[s.name], s) for s in specs])


def check_length(tables: dict[str, DataFrame], specs=MODEL_TABLES) -> DataFrame:
    return union_all([length_violations(tables[s.name], s) for s in specs if s.length_limits])


def check_domain(tables: dict[str, DataFrame], specs=MODEL_TABLES) -> DataFrame:
    return union_all([domain_violations(tables[s.name], s) for s in specs if s.domains])


def clinical_value_warnings(tables: dict[str, DataFrame], specs=MODEL_TABLES) -> DataFrame:
    return union_all([documented_value_warnings(tables[s.name], s) for s in specs if s.documented_values])


def check_unique(tables: dict[str, DataFrame], specs=MODEL_TABLES) -> DataFrame:
    return union_all([unique_violations(tables[s.name], s) for s in specs])


def check_foreign_key(tables: dict[str, DataFrame], specs=MODEL_TABLES) -> DataFrame:
    return foreign_key_violations(tables, list(specs))


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per (table_name, rule, column_name) over every check of the nine tables.

    ``violations`` counts reported rows; ``values`` counts distinct row ids
    among them. The per-row rules (not_null, length, domain) of a table are
    evaluated in one scan of it.
    """
    parts = []
    for spec in MODEL_TABLES:
        df = tables[spec.name]
        parts.append(row_rule_violations(df, spec))
        for key in spec.unique_keys:
            parts.append(key_rule_violations(df, spec, ",".join(key), [F.col(c) for c in key]))
        parts += reference_rule_violations(tables, spec)
    parts.append(
        assignment_start_duplicates(tables["task_assignment"]).select(
            F.lit("task_assignment").alias("table_name"), F.lit("unique").alias("rule"),
            F.lit(ASSIGNMENT_START_KEY).alias("column_name"), id_text("id").alias("row_id"),
        )
    )
    return union_all(parts).groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("row_id").alias("values")
    )


# ---------------------------------------------------------------------------
# Deletes through references


def delete_blockers(tables: dict[str, DataFrame], table: str, ids: DataFrame) -> DataFrame:
    """Rows that forbid deleting ``ids`` from ``table`` through a non-cascading reference.

    ``ids`` is a one-column DataFrame of the ids to delete. Output:
    (table_name, column_name, row_id), one row per referencing row.
    """
    doomed = ids.select(F.col(ids.columns[0]).alias("_d")).distinct()
    frames = []
    for spec in MODEL_TABLES:
        for ref in spec.references:
            if ref.parent != table or ref.on_delete != "refuse":
                continue
            child = tables[spec.name]
            rows = child.join(doomed, child[ref.column] == doomed["_d"], "left_semi")
            frames.append(rows.select(
                F.lit(spec.name).alias("table_name"), F.lit(ref.column).alias("column_name"),
                id_text("id").alias("row_id"),
            ))
    if not frames:
        return ids.sparkSession.createDataFrame([], "table_name string, column_name string, row_id string")
    return union_all(frames)


def cascade_plan(tables: dict[str, DataFrame], table: str, ids: DataFrame) -> dict[str, DataFrame]:
    """The rows a delete of ``ids`` from ``table`` removes, per table, following cascades.

    Returns ``{table_name: removed rows}`` for the table itself and every
    table reached through ``ON DELETE CASCADE`` references.
    """
    doomed = ids.select(F.col(ids.columns[0]).alias("_d")).distinct()
    removed = {table: tables[table].join(doomed, tables[table]["id"] == doomed["_d"], "left_semi")}
    for spec in MODEL_TABLES:
        for ref in spec.references:
            if ref.parent == table and ref.on_delete == "cascade":
                child = tables[spec.name]
                removed[spec.name] = child.join(doomed, child[ref.column] == doomed["_d"], "left_semi")
    return removed


def removal_report(removed: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id) for every removed row."""
    return union_all([
        df.select(F.lit(name).alias("table_name"), id_text("id").alias("row_id"))
        for name, df in removed.items()
    ])


def remaining_rows(tables: dict[str, DataFrame], removed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """New versions of the affected tables without the removed rows.

    Rows are removed by id; identical copies of a removed row go with it.
    """
    out = {}
    for name, gone in removed.items():
        out[name] = tables[name].join(gone.select("id").distinct(), "id", "left_anti").select(
            *tables[name].columns
        )
    return out


def row_rule_violations(df: DataFrame, spec: TableSpec, rules=("not_null", "length", "domain"),
                        length_columns: list[str] | None = None) -> DataFrame:
    """Per-row rules of one table in a single scan: (table_name, rule, column_name, row_id).

    Not-null, length and value-list rules look at one row at a time, so one
    projection with one explode covers them all.
    """
    found = []
    if "not_null" in rules:
        found += [(F.col(c).isNull(), "not_null", c) for c in spec.required]
    if "length" in rules:
        found += [
            (trimmed_length(c) > n, "length", c)
            for c, n in spec.length_limits.items()
            if length_columns is None or c in length_columns
        ]
    if "domain" in rules:
        found += [
            (F.col(c).isNotNull() & ~F.col(c).isin(*values), "domain", c) for c, values in spec.domains.items()
        ]
    if not found:
        return df.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in VIOLATION_COLUMNS))
    flags = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("r"), F.lit(col_name).alias("c")))
        for cond, rule, col_name in found
    ]))
    return df.select(id_text("id").alias("row_id"), F.explode(flags).alias("_v")).select(
        F.lit(spec.name).alias("table_name"), F.col("_v.r").alias("rule"), F.col("_v.c").alias("column_name"),
        "row_id",
    )


def key_rule_violations(df: DataFrame, spec: TableSpec, key_name: str, key: list[Column]) -> DataFrame:
    """Rows sharing a key value with another row, as (table_name, 'unique', key_name, row_id)."""
    names = [f"_k{i}" for i in range(len(key))]
    return duplicate_key_rows(df, key, names).select(
        F.lit(spec.name).alias("table_name"), F.lit("unique").alias("rule"), F.lit(key_name).alias("column_name"),
        id_text("id").alias("row_id"),
    )


def reference_rule_violations(tables: dict[str, DataFrame], spec: TableSpec) -> list[DataFrame]:
    """One frame per reference of ``spec``: (table_name, 'foreign_key', column_name, row_id)."""
    return [
        missing_references(tables[spec.name], ref.column, tables[ref.parent]).select(
            F.lit(spec.name).alias("table_name"), F.lit("foreign_key").alias("rule"),
            F.lit(ref.column).alias("column_name"), id_text("id").alias("row_id"),
        )
        for ref in spec.references
    ]


def batch_violations(existing: DataFrame, batch: DataFrame, spec: TableSpec,
                     parents: dict[str, DataFrame]) -> DataFrame:
    """Rules a batch about to be appended to ``existing`` breaks: (rule, column_name, row_id).

    Per-row rules and references are checked on the batch; unique keys are
    checked over existing and batch rows together, but only batch rows are
    reported. Existing rows are first cut down to the batch's keys, so a small
    batch does not group a large table. ``parents`` maps each referenced table
    name to its rows.
    """
    frames = [row_rule_violations(batch, spec).drop("table_name")]
    for key in spec.unique_keys:
        names = [f"_k{i}" for i in range(len(key))]
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        keyed = batch.select("*", *[F.col(c).alias(n) for c, n in zip(key, names)])
        new_keys = keyed.where(complete).select(*names)
        known = existing.where(complete).select(*[F.col(c).alias(n) for c, n in zip(key, names)])
        repeated = (
            known.join(new_keys, names, "left_semi").unionByName(new_keys)
            .groupBy(*names).count().where(F.col("count") > 1).drop("count")
        )
        frames.append(keyed.join(repeated, names, "left_semi").select(
            F.lit("unique").alias("rule"), F.lit(",".join(key)).alias("column_name"), id_text("id").alias("row_id")
        ))
    for ref in spec.references:
        frames.append(missing_references(batch, ref.column, parents[ref.parent]).select(
            F.lit("foreign_key").alias("rule"), F.lit(ref.column).alias("column_name"), id_text("id").alias("row_id")
        ))
    return union_all(frames)


def broken_values(rows: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame],
                  keys: list[list[Column]]) -> dict[str, DataFrame]:
    """The values that break the rules about other rows, by the name of their flag.

    ``accepted`` has the rows of each referenced table that a reference may name; ``keys`` lists the
    unique keys. Repeated keys and missing references are found among distinct values, so a parent with very
    many children is looked up once. Rows equal in every column count as one: a key is repeated when the hashes
    of its rows differ.
    """
    broken = {}
    of_row = F.xxhash64(*spec.column_names, *[F.col(c).isNull() for c in spec.column_names])  # NULLs alone add nothing
    for i, key in enumerate(keys):
        names = [f"_key{i}_{j}" for j in range(len(key))]
        complete = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])
        hashed = rows.select(*[k.alias(n) for k, n in zip(key, names)], of_row.alias("_row")).where(complete)
        broken[f"_unique{i}"] = hashed.groupBy(*names).agg(
            F.min("_row").alias("_low"), F.max("_row").alias("_high")).where("_low < _high").select(*names)
    for i, ref in enumerate(spec.references):
        parents = accepted[ref.parent].select(F.col("id").alias(ref.column)).distinct()
        broken[f"_foreign{i}"] = rows.where(F.col(ref.column).isNotNull()).select(ref.column).distinct().join(
            parents, ref.column, "left_anti")
    return broken


def rules_broken(rows: DataFrame, spec: TableSpec, broken: dict[str, DataFrame],
                 keys: list[list[Column]]) -> DataFrame:
    """``rows`` with ``rules``, the sorted names of the rules each breaks: domain, foreign_key, length, not_null, unique.

    ``broken`` has the :func:`broken_values` of the same ``keys``. Read from files they have a known size, so the rows
    are only shuffled for those that are too many to send to every task.
    """
    for i, key in enumerate(keys):
        names = [f"_key{i}_{j}" for j in range(len(key))]
        flagged = broken[f"_unique{i}"].withColumn(f"_unique{i}", F.lit(True))
        rows = rows.withColumns(dict(zip(names, key))).join(flagged, names, "left").drop(*names)
    for i, ref in enumerate(spec.references):
        rows = rows.join(broken[f"_foreign{i}"].withColumn(f"_foreign{i}", F.lit(True)), ref.column, "left")
    found = {
        "domain": [~F.col(c).isin(*values) for c, values in spec.domains.items()],
        "foreign_key": [F.col(f"_foreign{i}") for i in range(len(spec.references))],
        "length": [trimmed_length(c) > n for c, n in spec.length_limits.items()],
        "not_null": [F.col(c).isNull() for c in spec.required],
        "unique": [F.col(f"_unique{i}") for i in range(len(keys))],
    }
    broken = [F.when(reduce(lambda a, b: a | b, conditions), F.lit(rule)) for rule, conditions in found.items() if conditions]
    return rows.select(*spec.column_names, F.array_compact(F.array(*broken)).alias("rules"))


def cascade_delete(tables: dict[str, DataFrame], table: str, ids: DataFrame) -> dict[str, DataFrame]:
    """New versions of ``table`` and every table it cascades to, without the deleted rows.

    Does not check refusing references; run :func:`delete_blockers` first.
    """
    return remaining_rows(tables, cascade_plan(tables, table, ids))


# ---------------------------------------------------------------------------
# Per-row decisions for encounter loads

ENCOUNTER_REASONS = ("id_repeated", "patient_missing", "practitioner_missing", "status_length", "status_null")


def encounter_reasons(encounter: DataFrame, patient: DataFrame, practitioner: DataFrame,
                      all_ids: DataFrame | None = None) -> DataFrame:
    """Each encounter row with ``reasons``, the sorted names of the encounter rules it breaks.

    ``all_ids`` is the id column of every encounter row the id rule looks at
    (by default ``encounter`` itself). Reference and id rules are decided
    on distinct values first and joined back as flags, so every input row
    gives exactly one output row.
    """
    all_ids = all_ids if all_ids is not None else encounter.select("id")
    missing_patients = (
        encounter.select(F.col("patient_id").alias("_p")).distinct()
        .join(patient.select(F.col("id").alias("_p")).distinct(), "_p", "left_anti")
        .withColumn("_patient_missing", F.lit(True))
    )
    missing_practitioners = (
        encounter.where(F.col("practitioner_id").isNotNull())
        .select(F.col("practitioner_id").alias("_d")).distinct()
        .join(practitioner.select(F.col("id").alias("_d")).distinct(), "_d", "left_anti")
        .withColumn("_practitioner_missing", F.lit(True))
    )
    repeated = (
        all_ids.groupBy(F.col("id").alias("_i")).count().where(F.col("count") > 1)
        .select("_i", F.lit(True).alias("_id_repeated"))
    )
    flagged = (
        encounter.join(missing_patients, encounter["patient_id"].eqNullSafe(missing_patients["_p"]), "left")
        .join(missing_practitioners, encounter["practitioner_id"] == missing_practitioners["_d"], "left")
        .join(repeated, encounter["id"] == repeated["_i"], "left")
    )
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(F.col("_id_repeated"), F.lit("id_repeated")),
        F.when(F.col("_patient_missing"), F.lit("patient_missing")),
        F.when(F.col("_practitioner_missing"), F.lit("practitioner_missing")),
        F.when(trimmed_length("status") > 50, F.lit("status_length")),
        F.when(F.col("status").isNull(), F.lit("status_null")),
    )))
    return flagged.select(*[encounter[c] for c in encounter.columns], reasons.alias("reasons"))
