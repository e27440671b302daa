"""Jobs that change the task tables: materializing occurrences, building an
assignment schedule, merging the status feed, bulk status updates and deletes.

Every job writes new files under a fresh folder in the shared work area and
never overwrites what it reads. Appends go to append tables, whose batches
appear only when complete (see :mod:`caretide.sources.tables`), which is what
makes them safe to rerun after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretide.model import OCCURRENCE_STATUSES, RECURRENCE_VALUES, TASK_ASSIGNMENT, TASK_OCCURRENCE
from caretide.operators import balancing, integrity, schedule, task_history
from caretide.operators.keys import consecutive_ids
from caretide.plans.task_reports import (
    APPLY_STATUS_CHANGES_SQL, MATERIALIZE_OCCURRENCES_SQL, OCCURRENCE_HISTORY_SQL, REGENERATE_OCCURRENCES_SQL,
    UPDATE_STATUS_SQL,
)
from caretide.sources.tables import (
    append_batch,
    read_append_table,
    read_table,
    read_tables,
    work_dir,
    write_snapshot,
)

SCHEDULE_SEED = 20260101


def materialize_into(task: DataFrame, table_dir: str) -> DataFrame:
    """Append to the occurrence table at ``table_dir`` every expected occurrence not yet stored.

    The new rows get ids counting up from the largest stored id (1 for an
    empty table) in (task_id, occurrence_date) order, status Not Started,
    and no assignee or stamp. They are written as one batch named after
    their first id, so:

    * a rerun after success finds nothing missing and writes nothing;
    * a rerun after a stop sees only published batches, so it computes the
      same rows and ids again, whatever files the stopped run left.

    Returns the appended rows (empty when nothing was missing).
    """
    spark = task.sparkSession
    stored = read_append_table(spark, table_dir, TASK_OCCURRENCE.schema)
    missing = schedule.missing_occurrences(task, stored)
    first_id = stored.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    rows = schedule.new_occurrence_rows(missing, first_id)
    if rows.isEmpty():
        return rows
    append_batch(rows, table_dir, first_id)
    return read_append_table(spark, table_dir, TASK_OCCURRENCE.schema, lambda batch: batch == first_id)


def materialize_occurrences(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Copy the stored occurrences to a new occurrence table and append the missing ones.

    Returns the appended rows.
    """
    out_dir = out_dir or work_dir(spark, "materialize_occurrences")
    table_dir = f"{out_dir}/task_occurrence"
    append_batch(read_table(spark, root, "task_occurrence"), table_dir, 0)
    return materialize_into(read_table(spark, root, "task"), table_dir)


def assign_schedule(spark: SparkSession, root: str, seed: int = SCHEDULE_SEED,
                    out_dir: str | None = None) -> DataFrame:
    """Build one assignment window per expected occurrence, each given to a random person.

    Writes the windows as a new assignment table with ids 1..N in
    (task_id, assigned_from) order; returns the windows in that order.
    """
    out_dir = out_dir or work_dir(spark, "assign_schedule")
    windows = schedule.assign_schedule(read_table(spark, root, "task"), read_table(spark, root, "person"), seed)
    numbered = consecutive_ids(windows, [F.asc("task_id"), F.asc("assigned_from")], 1, "id")
    written = write_snapshot(numbered.select(*TASK_ASSIGNMENT.column_names), f"{out_dir}/task_assignment")
    return written.select("task_id", "person_id", "assigned_from", "assigned_to").orderBy(
        "task_id", "assigned_from"
    )


def apply_status_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the status change feed into the stored occurrences and write the new snapshot.

    Changes with an invalid status go to ``status_change_quarantine``;
    changes naming an occurrence that is not stored go to
    ``status_change_orphans``. The snapshot depends only on the inputs, so a
    rerun on the same feed gives the same snapshot.
    """
    out_dir = out_dir or work_dir(spark, "apply_status_changes")
    occ = read_table(spark, root, "task_occurrence")
    feed = read_table(spark, root, "status_change")
    schedule.invalid_changes(feed).write.mode("errorifexists").parquet(f"{out_dir}/status_change_quarantine")
    schedule.changes_for_missing_occurrences(feed, occ).write.mode("errorifexists").parquet(
        f"{out_dir}/status_change_orphans"
    )
    return write_snapshot(schedule.apply_status_changes(occ, feed), f"{out_dir}/task_occurrence")


def update_status(spark: SparkSession, root: str, status: str = "Completed",
                  out_dir: str | None = None) -> DataFrame:
    """Set every stored occurrence to ``status`` with the completion rule; write a new snapshot."""
    if status not in OCCURRENCE_STATUSES:
        raise ValueError(f"status must be one of {OCCURRENCE_STATUSES}")
    out_dir = out_dir or work_dir(spark, "update_status")
    occ = read_table(spark, root, "task_occurrence")
    return write_snapshot(schedule.update_status(occ, status), f"{out_dir}/task_occurrence")


def regenerate_occurrences(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write a new occurrence table that follows the task rules as they are now, begun work kept."""
    out_dir = out_dir or work_dir(spark, "regenerate_occurrences")
    table, stored = read_table(spark, root, "task"), read_table(spark, root, "task_occurrence")
    return write_snapshot(task_history.regenerate_occurrences(table, stored), f"{out_dir}/task_occurrence")


def occurrence_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every status transition of the occurrences as a history table."""
    out_dir = out_dir or work_dir(spark, "occurrence_history")
    changes = read_table(spark, root, "status_change")
    return write_snapshot(task_history.occurrence_history(changes), f"{out_dir}/occurrence_history")


# ---------------------------------------------------------------------------
# Deletes


def delete_tasks(tables: dict[str, DataFrame], task_ids: DataFrame, out_dir: str) -> DataFrame:
    """Delete tasks with their assignments and occurrences; write the three new tables.

    Ids matching no task still remove their orphan children. Returns
    (table_name, row_id) of every removed row.
    """
    removed = integrity.cascade_plan(tables, "task", task_ids)
    report = write_snapshot(integrity.removal_report(removed), f"{out_dir}/removed")
    for name, df in integrity.remaining_rows(tables, removed).items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return report


def tasks_to_retire(tables: dict[str, DataFrame]) -> DataFrame:
    """Task ids to clean out: tasks with an invalid recurrence rule, and task ids that children
    reference but that no task row holds."""
    task = tables["task"]
    invalid = task.where(F.col("recurrence").isNull() | ~F.col("recurrence").isin(*RECURRENCE_VALUES)).select("id")
    referenced = (
        tables["task_assignment"].select(F.col("task_id").alias("id"))
        .unionByName(tables["task_occurrence"].select(F.col("task_id").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    orphans = referenced.join(task.select("id"), "id", "left_anti")
    return invalid.unionByName(orphans).distinct()


def delete_tasks_cascade(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete the tasks with invalid rules and the children of missing tasks, cascading."""
    out_dir = out_dir or work_dir(spark, "delete_tasks_cascade")
    tables = read_tables(spark, root, ["task", "task_assignment", "task_occurrence"])
    return delete_tasks(tables, tasks_to_retire(tables), out_dir)


def delete_persons(tables: dict[str, DataFrame], person_ids: DataFrame, out_dir: str) -> DataFrame:
    """Delete persons with their assignments unless an occurrence names one of them.

    When refused, nothing is written but ``blockers`` (the occurrences that
    forbid the delete) and no rows are returned. Otherwise the new person
    and assignment tables are written and (table_name, row_id) of every
    removed row is returned.
    """
    blockers = write_snapshot(
        integrity.delete_blockers(tables, "person", person_ids), f"{out_dir}/blockers"
    )
    if not blockers.isEmpty():
        return blockers.sparkSession.createDataFrame([], "table_name string, row_id string")
    removed = integrity.cascade_plan(tables, "person", person_ids)
    report = write_snapshot(integrity.removal_report(removed), f"{out_dir}/removed")
    for name, df in integrity.remaining_rows(tables, removed).items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return report


def duplicate_persons(person: DataFrame) -> DataFrame:
    """Ids of persons whose full name repeats that of a person with a smaller id."""
    first = person.groupBy("full_name").agg(F.min("id").alias("_first"))
    return person.join(first, "full_name").where(F.col("id") > F.col("_first")).select("id")


def delete_persons_cascade(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Delete the persons that repeat another person's name, with their assignments,
    unless an occurrence names one of them."""
    out_dir = out_dir or work_dir(spark, "delete_persons_cascade")
    tables = read_tables(spark, root, ["person", "task_assignment", "task_occurrence"])
    return delete_persons(tables, duplicate_persons(tables["person"]), out_dir)


def assign_open_occurrences(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Give unfinished occurrences without anyone responsible to people, and write the new occurrence table.

    Loads end as even as they can. Returns who was given which occurrence; on the new table a
    second run finds nothing to give.
    """
    out_dir = out_dir or work_dir(spark, "assign_open_occurrences")
    tables = read_tables(spark, root, ["task_occurrence", "task_assignment", "person"])
    occurrence = tables["task_occurrence"]
    given = write_snapshot(
        balancing.assign_open_occurrences(occurrence, tables["task_assignment"], tables["person"]), f"{out_dir}/given")
    assignee = F.coalesce("assigned_person_id", "person_id").alias("assigned_person_id")
    write_snapshot(
        occurrence.join(given, F.col("id") == F.col("occurrence_id"), "left").select(
            *[assignee if c == "assigned_person_id" else c for c in TASK_OCCURRENCE.column_names]),
        f"{out_dir}/task_occurrence")
    return given


# ---------------------------------------------------------------------------
# Reference SQL for the task jobs

_RETIRED_TASKS_SQL = """
(SELECT id FROM task WHERE recurrence IS NULL OR recurrence NOT IN ('none', 'daily', 'weekly', 'monthly')
 UNION
 SELECT task_id FROM (SELECT task_id FROM task_assignment UNION SELECT task_id FROM task_occurrence) r
 WHERE task_id IS NOT NULL AND task_id NOT IN (SELECT id FROM task))
"""

DELETE_TASKS_CASCADE_SQL = f"""
SELECT 'task' AS table_name, CAST(id AS VARCHAR) AS row_id FROM task WHERE id IN {_RETIRED_TASKS_SQL}
UNION ALL
SELECT 'task_assignment', CAST(id AS VARCHAR) FROM task_assignment WHERE task_id IN {_RETIRED_TASKS_SQL}
UNION ALL
SELECT 'task_occurrence', CAST(id AS VARCHAR) FROM task_occurrence WHERE task_id IN {_RETIRED_TASKS_SQL}
"""

_DUPLICATE_PERSONS_SQL = """
(SELECT p.id FROM person p WHERE p.id > (SELECT min(q.id) FROM person q WHERE q.full_name = p.full_name))
"""

DELETE_PERSONS_CASCADE_SQL = f"""
WITH blocked AS (SELECT count(*) AS n FROM task_occurrence WHERE assigned_person_id IN {_DUPLICATE_PERSONS_SQL})
SELECT 'person' AS table_name, CAST(id AS VARCHAR) AS row_id FROM person
WHERE id IN {_DUPLICATE_PERSONS_SQL} AND (SELECT n FROM blocked) = 0
UNION ALL
SELECT 'task_assignment', CAST(id AS VARCHAR) FROM task_assignment
WHERE person_id IN {_DUPLICATE_PERSONS_SQL} AND (SELECT n FROM blocked) = 0
"""
