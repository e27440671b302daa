"""Loading raw tables into the typed model tables, all or nothing.

Parquet has no transactions, so every load writes to a new folder: the
violations table always, the typed tables only when the whole load is clean.
A reader of an older version is never disturbed, and a stopped load leaves
no partial tables behind: the typed tables are written only after the
violations are known to be empty, and :func:`loaded_tables` finds them only once
all of them are complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretide.model import (
    ASSIGNMENT_OPEN_START,
    CLINICAL_TABLES,
    ENCOUNTER,
    MODEL_TABLES,
    SPECS,
    TASK_ASSIGNMENT,
    TASK_TABLES,
    TableSpec,
)
from caretide.operators import integrity
from caretide.plans import integrity_reports as sql
from caretide.sources.tables import (
    append_batch, new_folder, publish, published, read_append_table, read_tables, work_dir, write_snapshot,
    write_tables,
)


def clinical_load_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule broken by the five clinical tables: not_null, length, unique and foreign_key."""
    frames = []
    for spec in CLINICAL_TABLES:
        df = tables[spec.name]
        frames.append(integrity.row_rule_violations(df, spec, ("not_null", "length")))
        for key in spec.unique_keys:
            frames.append(integrity.key_rule_violations(df, spec, ",".join(key), [F.col(c) for c in key]))
        frames += integrity.reference_rule_violations(tables, spec)
    return integrity.union_all(frames)


TASK_LENGTH_COLUMNS = ["full_name", "title", "description"]
ASSIGNMENT_START_COLUMNS = "task_id,person_id,assigned_from"


def task_load_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule broken by the four task tables: not_null, length, domain, unique and foreign_key."""
    frames = []
    for spec in TASK_TABLES:
        df = tables[spec.name]
        frames.append(integrity.row_rule_violations(df, spec, length_columns=TASK_LENGTH_COLUMNS))
        for key in spec.unique_keys:
            frames.append(integrity.key_rule_violations(df, spec, ",".join(key), [F.col(c) for c in key]))
        frames += integrity.reference_rule_violations(tables, spec)
    asg = tables["task_assignment"]
    frames.append(integrity.key_rule_violations(
        asg, TASK_ASSIGNMENT, ASSIGNMENT_START_COLUMNS,
        [F.col("task_id"), F.col("person_id"), F.coalesce(F.col("assigned_from"), F.lit(dt.date(1900, 1, 1)))],
    ))
    return integrity.union_all(frames)


def _declared(df: DataFrame, name: str) -> DataFrame:
    """The columns of a model table with their declared comments."""
    return df.select([F.col(f.name).alias(f.name, metadata=f.metadata) for f in SPECS[name].schema.fields])


def load_all_or_nothing(tables: dict[str, DataFrame], violations: DataFrame, out_dir: str) -> DataFrame:
    """Write ``violations`` to ``out_dir/violations``; write the tables only if it is empty.

    Returns the written violations. Typed tables keep their declared column
    comments, which Parquet stores with the schema; all appear at once.
    """
    written = write_snapshot(violations, f"{out_dir}/violations")
    if written.isEmpty():
        folder = new_folder(0)
        write_tables({name: _declared(df, name) for name, df in tables.items()}, f"{out_dir}/{folder}")
        publish(written.sparkSession, out_dir, 0, folder)
    return written


def loaded_tables(spark: SparkSession, out_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """The typed tables of a finished load by name; none if it was refused or stopped."""
    return {
        name: spark.read.parquet(f"{out_dir}/{folder}/{name}")
        for _, folder in published(spark, out_dir).values() for name in names
    }


def load_clinical_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the five raw clinical tables with their declared types, all or nothing.

    Returns every violation as (table_name, rule, column_name, row_id).
    """
    out_dir = out_dir or work_dir(spark, "load_clinical_tables")
    tables = read_tables(spark, root, [t.name for t in CLINICAL_TABLES])
    return load_all_or_nothing(tables, clinical_load_violations(tables), out_dir)


def load_task_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the four raw task tables with their declared types, all or nothing."""
    out_dir = out_dir or work_dir(spark, "load_task_tables")
    tables = read_tables(spark, root, [t.name for t in TASK_TABLES])
    return load_all_or_nothing(tables, task_load_violations(tables), out_dir)


# ---------------------------------------------------------------------------
# Encounter loads with per-row decisions

def quarantine_load_encounters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accept encounter rows that pass the encounter rules and quarantine the rest with reasons.

    Writes ``encounter`` (accepted rows) and ``encounter_quarantine`` (rows
    plus their reasons) under ``out_dir``; returns (id, accepted, reasons).
    """
    out_dir = out_dir or work_dir(spark, "quarantine_load_encounters")
    t = read_tables(spark, root, ["encounter", "patient", "practitioner"])
    decided = write_snapshot(integrity.encounter_reasons(t["encounter"], t["patient"], t["practitioner"]),
                             f"{out_dir}/_decisions")
    accepted = F.size("reasons") == 0
    decided.where(accepted).drop("reasons").write.mode("errorifexists").parquet(f"{out_dir}/encounter")
    decided.where(~accepted).write.mode("errorifexists").parquet(f"{out_dir}/encounter_quarantine")
    return decided.select("id", accepted.alias("accepted"), "reasons")


def unique_keys(spec: TableSpec) -> list[list[Column]]:
    """The unique keys of a table as the loads check them, the stricter one of assignments included."""
    keys = [[F.col(c) for c in key] for key in spec.unique_keys]
    if spec is TASK_ASSIGNMENT:
        start = F.coalesce("assigned_from", F.lit(ASSIGNMENT_OPEN_START).cast("date"))
        keys.append([F.col("task_id"), F.col("person_id"), start])
    return keys


def load_accepting_rows(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load every row that breaks no rule and quarantine the others, over any set of model tables.

    Parents are decided before their children: a row that refers to a quarantined row is
    quarantined too. Rows equal in every column count as one. Rows that share a unique key are all
    quarantined, as nothing tells which is right.

    The typed tables and, under ``quarantine``, the other rows with their ``rules`` appear at once when
    all are written; :func:`loaded_tables` finds them. Returns (table_name, row_id, rules) of every quarantined row.
    """
    waiting = [spec for spec in MODEL_TABLES if spec.name in tables]
    spark = tables[waiting[0].name].sparkSession
    decided: dict[str, DataFrame] = {}
    while waiting:
        ready = [s for s in waiting if all(r.parent in decided for r in s.references)]
        accepted = {name: df.where("size(rules) = 0") for name, df in decided.items()}
        broken = {s.name: integrity.broken_values(tables[s.name], s, accepted, unique_keys(s)) for s in ready}
        paths = write_tables({
            f"{name}/{flag}": values for name, flags in broken.items() for flag, values in flags.items()
        }, f"{out_dir}/_broken")
        decided |= {s.name: integrity.rules_broken(
            tables[s.name], s, {flag: spark.read.parquet(paths[f"{s.name}/{flag}"]) for flag in broken[s.name]},
            unique_keys(s)) for s in ready}
        waiting = [s for s in waiting if s not in ready]

    folder = new_folder(0)
    write_tables(
        {name: _declared(df.where("size(rules) = 0").distinct(), name) for name, df in decided.items()}
        | {f"quarantine/{name}": df.where("size(rules) > 0").distinct() for name, df in decided.items()},
        f"{out_dir}/{folder}")
    publish(spark, out_dir, 0, folder)
    return integrity.union_all([
        df.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("row_id"), "rules")
        for name, df in loaded_tables(spark, out_dir, [f"quarantine/{name}" for name in decided]).items()
    ]).withColumn("table_name", F.substring_index("table_name", "/", -1))


def quarantine_load_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load every valid row of the nine raw tables and quarantine the rest with the rules they break."""
    return load_accepting_rows(
        read_tables(spark, root, [t.name for t in MODEL_TABLES]), out_dir or work_dir(spark, "quarantine_load_tables"))


VALIDATED_APPEND_CUTOFF = dt.datetime(2026, 7, 1)


def batch_violations(existing: DataFrame, batch: DataFrame, patient: DataFrame,
                     practitioner: DataFrame) -> DataFrame:
    """Encounter rules broken by batch rows: (rule, column_name, row_id); existing rows are never reported."""
    return integrity.batch_violations(
        existing, batch, ENCOUNTER, {"patient": patient, "practitioner": practitioner}
    )


def append_if_valid(spark: SparkSession, table_dir: str, batch: DataFrame, spec, parents: dict[str, DataFrame],
                    violations_dir: str, batch_number: int) -> DataFrame:
    """Append ``batch`` to the append table at ``table_dir`` only if it breaks no rule of ``spec``.

    Keys are checked against the committed rows too; references against
    ``parents``. The violations are written to ``violations_dir`` and
    returned; the batch is written as ``batch=<batch_number>`` only when
    there are none, so either all of it is appended or none.
    """
    existing = read_append_table(spark, table_dir, spec.loose_schema)
    violations = write_snapshot(integrity.batch_violations(existing, batch, spec, parents), violations_dir)
    if violations.isEmpty():
        append_batch(batch.select(*spec.column_names), table_dir, batch_number)
    return violations


def validated_append(spark: SparkSession, root: str, cutoff: dt.datetime = VALIDATED_APPEND_CUTOFF,
                     out_dir: str | None = None) -> DataFrame:
    """Append encounters entered from ``cutoff`` on to the earlier ones, only if all pass.

    The encounter table is written as an append table under ``out_dir``:
    the existing rows as one batch and, when the batch has no violation, the
    new rows as the next. Returns the violations; empty means appended.
    """
    out_dir = out_dir or work_dir(spark, "validated_append")
    t = read_tables(spark, root, ["encounter", "patient", "practitioner"])
    before = F.col("created_at") < F.lit(cutoff)
    existing = t["encounter"].where(before)
    batch = t["encounter"].where(~before | F.col("created_at").isNull())
    table_dir = f"{out_dir}/encounter"
    append_batch(existing, table_dir, 0)
    return append_if_valid(
        spark, table_dir, batch, ENCOUNTER, {"patient": t["patient"], "practitioner": t["practitioner"]},
        f"{out_dir}/violations", 1,
    )


# ---------------------------------------------------------------------------
# Creating the model tables


def create_model_tables(spark: SparkSession, root: str | None = None, location: str | None = None,
                        database: str = "caretide") -> DataFrame:
    """Create the nine model tables in the session catalog, if absent, and describe them.

    Tables are Parquet tables at ``location/<name>`` with declared column
    types, DEFAULT values and column comments; rerunning leaves existing
    tables and their data alone. Parquet tables enforce no NOT NULL, so required
    columns are only reported. Returns one row per declared column: table_name, column_name, data_type, required,
    default_value, comment.
    """
    location = location or work_dir(spark, "model_tables")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for spec in MODEL_TABLES:
        cols = []
        for c in spec.columns:
            ddl = f"{c.name} {c.dtype.simpleString()}"
            default = _sql_default(c)
            if default is not None:
                ddl += f" DEFAULT {default}"
            if c.comment:
                ddl += " COMMENT '" + c.comment.replace("'", "\\'") + "'"
            cols.append(ddl)
            rows.append((spec.name, c.name, c.dtype.simpleString(), c.required, default, c.comment))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{spec.name} ({', '.join(cols)}) "
            f"USING parquet LOCATION '{location}/{spec.name}'"
        )
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, data_type string, required boolean, "
        "default_value string, comment string",
    )


def _sql_default(c) -> str | None:
    if c.default is None or c.default in ("uuid", "serial"):
        return None
    if c.default == "now":
        return "current_timestamp()" if c.dtype.simpleString() == "timestamp" else "localtimestamp()"
    if isinstance(c.default, bool):
        return "true" if c.default else "false"
    return "'" + str(c.default) + "'"


# ---------------------------------------------------------------------------
# Reference SQL for the load jobs


def _rules_sql(not_null: str, length: str, unique: str, foreign_key: str, domain: str | None = None) -> str:
    parts = [
        f"SELECT table_name, 'not_null' AS rule, column_name, row_id FROM ({not_null}) a",
        f"SELECT table_name, 'length', column_name, row_id FROM ({length}) b",
        f"SELECT table_name, 'unique', key_name, row_id FROM ({unique}) c",
        f"SELECT table_name, 'foreign_key', column_name, row_id FROM ({foreign_key}) d",
    ]
    if domain:
        parts.append(f"SELECT table_name, 'domain', column_name, row_id FROM ({domain}) e")
    return "\nUNION ALL\n".join(parts)


def _build_load_sql():
    clinical = _rules_sql(
        sql.not_null_sql(CLINICAL_TABLES), sql.length_sql(CLINICAL_TABLES),
        sql.unique_sql(CLINICAL_TABLES), sql.foreign_key_sql(CLINICAL_TABLES),
    )
    start_key = sql.duplicates_sql(
        "task_assignment", ["t.task_id", "t.person_id", "coalesce(t.assigned_from, DATE '1900-01-01')"]
    )
    tasks = _rules_sql(
        sql.not_null_sql(TASK_TABLES), sql.length_sql(TASK_TABLES, TASK_LENGTH_COLUMNS),
        sql.unique_sql(TASK_TABLES), sql.foreign_key_sql(TASK_TABLES),
        sql.value_list_sql(lambda t: t.domains, TASK_TABLES),
    ) + (
        f"\nUNION ALL\nSELECT 'task_assignment', 'unique', '{ASSIGNMENT_START_COLUMNS}', "
        f"CAST(id AS VARCHAR) FROM ({start_key}) s"
    )
    return clinical, tasks


LOAD_CLINICAL_TABLES_SQL, LOAD_TASK_TABLES_SQL = _build_load_sql()

QUARANTINE_LOAD_ENCOUNTERS_SQL = """
SELECT id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT e.id, list_sort(list_distinct([
    CASE WHEN e.id IN (SELECT id FROM encounter GROUP BY id HAVING count(*) > 1) THEN 'id_repeated' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM patient p WHERE p.id = e.patient_id) THEN 'patient_missing' END,
    CASE WHEN e.practitioner_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM practitioner d WHERE d.id = e.practitioner_id)
         THEN 'practitioner_missing' END,
    CASE WHEN length(rtrim(e.status, ' ')) > 50 THEN 'status_length' END,
    CASE WHEN e.status IS NULL THEN 'status_null' END])) AS reasons
  FROM encounter e) t
"""



def _quarantine_sql() -> str:
    """Per table the distinct rows with their rules, parents first, then the rows with any."""
    steps = []
    for spec in MODEL_TABLES:
        rules = [f"CASE WHEN {c} IS NULL THEN 'not_null' END" for c in spec.required]
        rules += [f"CASE WHEN length(rtrim({c}, ' ')) > {n} THEN 'length' END" for c, n in spec.length_limits.items()]
        rules += [f"CASE WHEN {c} NOT IN {values} THEN 'domain' END" for c, values in spec.domains.items()]
        rules += [
            f"CASE WHEN {r.column} NOT IN (SELECT id FROM {r.parent}_ruled WHERE len(rules) = 0) THEN 'foreign_key' END"
            for r in spec.references]
        keys = [list(key) for key in spec.unique_keys]
        if spec is TASK_ASSIGNMENT:
            keys.append(["task_id", "person_id", f"coalesce(assigned_from, DATE '{ASSIGNMENT_OPEN_START}')"])
        for key in keys:
            complete = " AND ".join(f"{c} IS NOT NULL" for c in key)
            rules.append(f"CASE WHEN {complete} AND count(*) OVER (PARTITION BY {', '.join(key)}) > 1 THEN 'unique' END")
        steps.append(f"{spec.name}_ruled AS (SELECT id, list_sort(list_distinct([{', '.join(rules)}])) AS rules "
                     f"FROM (SELECT DISTINCT * FROM {spec.name}) t)")
    found = "\nUNION ALL\n".join(
        f"SELECT '{t.name}' AS table_name, CAST(id AS VARCHAR) AS row_id, rules FROM {t.name}_ruled WHERE len(rules) > 0"
        for t in MODEL_TABLES)
    return "WITH " + ",\n".join(steps) + "\n" + found


QUARANTINE_LOAD_TABLES_SQL = _quarantine_sql()

VALIDATED_APPEND_SQL = f"""
WITH b AS (SELECT * FROM encounter
           WHERE created_at IS NULL OR NOT (created_at < TIMESTAMP '{VALIDATED_APPEND_CUTOFF.isoformat(sep=" ")}'))
SELECT 'not_null' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_id FROM b WHERE id IS NULL
UNION ALL SELECT 'not_null', 'patient_id', id FROM b WHERE patient_id IS NULL
UNION ALL SELECT 'not_null', 'status', id FROM b WHERE status IS NULL
UNION ALL SELECT 'length', 'status', id FROM b WHERE length(rtrim(status, ' ')) > 50
UNION ALL SELECT 'unique', 'id', id FROM b
  WHERE id IN (SELECT id FROM encounter WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'foreign_key', 'patient_id', id FROM b
  WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE p.id = b.patient_id)
UNION ALL SELECT 'foreign_key', 'practitioner_id', id FROM b
  WHERE practitioner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM practitioner d WHERE d.id = b.practitioner_id)
"""
