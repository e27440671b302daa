"""Runnable task reports: each job reads the task tables from a root folder and
returns the answer as a DataFrame.

Jobs that need a subject pick the busiest person by default (the one with
most assignments, or most direct assignments), which is also the costliest
case. Reference SQL beside each job states the same answer for DuckDB over
the tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretide.operators import schedule, task_history
from caretide.operators.clinical import busiest_key
from caretide.sources.tables import read_table

# Default parameters of the registered reports.
SCHEDULE_FIRST_DAY = "2026-01-01"
SCHEDULE_LAST_DAY = "2026-06-30"
DUE_FIRST_DAY = "2026-01-01"
DUE_LAST_DAY = "2026-03-31"
DUE_STATUS = "Not Started"
EXPANSION_HORIZON = "2027-01-01"
BULK_STATUS = "Completed"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Rule expansion as SQL: one row per n in 0..length-1.
_EXPAND_SQL = """
SELECT task_id,
       CASE recurrence WHEN 'daily' THEN start_date + CAST(k AS INTEGER)
                       WHEN 'weekly' THEN start_date + 7 * CAST(k AS INTEGER)
                       WHEN 'monthly' THEN CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE)
                       ELSE start_date END AS occurrence_date
FROM (SELECT id AS task_id, recurrence, start_date,
             unnest(range(0, CASE WHEN recurrence = 'none' THEN 1 ELSE recurrence_count END)) AS k
      FROM task
      WHERE recurrence IN ({rules})
        AND CASE WHEN recurrence = 'none' THEN 1 ELSE recurrence_count END >= 1) s
"""

EXPAND_OCCURRENCES_SQL = _EXPAND_SQL.format(rules="'none', 'daily', 'weekly', 'monthly'")
OCCURRENCES_MONTHLY_SQL = _EXPAND_SQL.format(rules="'monthly'")
OCCURRENCES_ONCE_SQL = _EXPAND_SQL.format(rules="'none'")
OCCURRENCES_DAILY_SQL = _EXPAND_SQL.format(rules="'daily'")
OCCURRENCES_WEEKLY_SQL = _EXPAND_SQL.format(rules="'weekly'")


def expand_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Every task's rule expanded into dated occurrences in one pass."""
    return schedule.expand_occurrences(_t(spark, root, "task"))


def occurrences_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly tasks expanded into one date per month for their count."""
    return schedule.occurrences_monthly(_t(spark, root, "task"))


def occurrences_once(spark: SparkSession, root: str) -> DataFrame:
    """One-time tasks on their start date."""
    return schedule.occurrences_once(_t(spark, root, "task"))


def occurrences_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily tasks expanded into one date per day for their count."""
    return schedule.occurrences_daily(_t(spark, root, "task"))


def occurrences_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly tasks expanded into one date per week for their count."""
    return schedule.occurrences_weekly(_t(spark, root, "task"))


# Brute force: walk every day from the start to the horizon, keep the series
# dates, then cut at the count, the end date and the horizon.
OCCURRENCES_BOUNDED_SQL = f"""
WITH steps AS (
  SELECT id AS task_id, recurrence, start_date, recurrence_count, recurrence_end_date,
         unnest(range(0, greatest(DATE '{EXPANSION_HORIZON}' - start_date + 1, 0))) AS k
  FROM task WHERE recurrence IN ('none', 'daily', 'weekly', 'monthly')),
dated AS (
  SELECT task_id, recurrence, recurrence_count, recurrence_end_date, k,
         CASE recurrence WHEN 'daily' THEN start_date + CAST(k AS INTEGER)
                         WHEN 'weekly' THEN start_date + 7 * CAST(k AS INTEGER)
                         WHEN 'monthly' THEN CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE)
                         ELSE start_date END AS d
  FROM steps WHERE recurrence <> 'none' OR k = 0)
SELECT task_id, d AS occurrence_date FROM dated
WHERE d <= DATE '{EXPANSION_HORIZON}'
  AND (recurrence_end_date IS NULL OR d <= recurrence_end_date)
  AND (recurrence = 'none' OR recurrence_count IS NULL OR k < recurrence_count)
"""


def occurrences_bounded(spark: SparkSession, root: str, until: str = EXPANSION_HORIZON) -> DataFrame:
    """Every task expanded up to a horizon, honouring counts and end dates."""
    return schedule.occurrences_bounded(_t(spark, root, "task"), until)


_MIDNIGHT = "timezone('UTC', CAST(occurrence_date AS TIMESTAMP))"

STAMP_COMPLETION_SQL = f"""
SELECT id, task_id, occurrence_date, status, assigned_person_id,
       CASE WHEN status = 'Completed' THEN {_MIDNIGHT} ELSE completed_at END AS completed_at
FROM task_occurrence
"""


def stamp_completion(spark: SparkSession, root: str) -> DataFrame:
    """Stored occurrences with the completion rule applied."""
    return schedule.stamp_completion(_t(spark, root, "task_occurrence"))


UPDATE_STATUS_SQL = f"""
SELECT id, task_id, occurrence_date, '{BULK_STATUS}' AS status, assigned_person_id,
       {_MIDNIGHT} AS completed_at
FROM task_occurrence
"""

STAMP_MISMATCHES_SQL = f"""
SELECT id, occurrence_date, completed_at, {_MIDNIGHT} AS expected_at FROM task_occurrence
WHERE status = 'Completed' AND (completed_at IS NULL OR completed_at <> {_MIDNIGHT})
"""


def stamp_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Completed occurrences whose stamp breaks the completion rule."""
    return schedule.stamp_mismatches(_t(spark, root, "task_occurrence"))


_BUSIEST_DIRECT_SQL = """
(SELECT assigned_person_id FROM task_occurrence WHERE assigned_person_id IS NOT NULL
 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""
_BUSIEST_ASSIGNEE_SQL = """
(SELECT person_id FROM task_assignment WHERE person_id IS NOT NULL
 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""
_COVERS = """a.task_id = o.task_id AND o.occurrence_date >= a.assigned_from
   AND (a.assigned_to IS NULL OR o.occurrence_date <= a.assigned_to)"""

PERSON_TASK_HISTORY_SQL = f"""
SELECT o.id, o.task_id, o.occurrence_date, o.status, o.assigned_person_id, o.completed_at, t.title
FROM task_occurrence o JOIN task t ON t.id = o.task_id
WHERE o.assigned_person_id = {_BUSIEST_DIRECT_SQL}
ORDER BY o.occurrence_date DESC
"""


def person_task_history(spark: SparkSession, root: str, person_id: int | None = None) -> DataFrame:
    """Occurrences assigned directly to a person, newest first; by default the busiest such person."""
    occ = _t(spark, root, "task_occurrence")
    if person_id is None:
        person_id = busiest_key(occ, "assigned_person_id")
    return schedule.person_task_history(occ, _t(spark, root, "task"), person_id)


OCCURRENCES_IN_ASSIGNMENT_SQL = f"""
SELECT o.id, o.task_id, o.occurrence_date, o.status, o.assigned_person_id, o.completed_at
FROM task_occurrence o JOIN task_assignment a ON {_COVERS}
WHERE a.person_id = {_BUSIEST_ASSIGNEE_SQL}
ORDER BY o.occurrence_date
"""


def occurrences_in_assignment(spark: SparkSession, root: str, person_id: int | None = None) -> DataFrame:
    """Occurrences inside a person's assignment windows; by default the most assigned person."""
    asg = _t(spark, root, "task_assignment")
    if person_id is None:
        person_id = busiest_key(asg, "person_id")
    return schedule.occurrences_in_assignment(_t(spark, root, "task_occurrence"), asg, person_id)


_RESPONSIBLE_SQL = f"""
SELECT id AS occurrence_id, assigned_person_id AS person_id, status
FROM task_occurrence WHERE assigned_person_id IS NOT NULL
UNION
SELECT o.id, a.person_id, o.status
FROM task_occurrence o LEFT JOIN task_assignment a ON {_COVERS}
WHERE o.assigned_person_id IS NULL
"""

EFFECTIVE_ASSIGNEES_SQL = f"""
SELECT DISTINCT occurrence_id, person_id FROM ({_RESPONSIBLE_SQL}) r
"""


def effective_assignees(spark: SparkSession, root: str) -> DataFrame:
    """Who is responsible for each stored occurrence."""
    return schedule.effective_assignees(_t(spark, root, "task_occurrence"), _t(spark, root, "task_assignment"))


PERSON_WORKLOAD_SQL = f"""
SELECT p.id AS person_id, count(DISTINCT r.occurrence_id) AS occurrences,
       count(DISTINCT r.occurrence_id) FILTER (WHERE r.status = 'Completed') AS completed
FROM person p LEFT JOIN ({_RESPONSIBLE_SQL}) r ON r.person_id = p.id
GROUP BY p.id
"""


def person_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per person: occurrences they are responsible for and how many are completed."""
    return schedule.person_workload(
        _t(spark, root, "person"), _t(spark, root, "task_occurrence"), _t(spark, root, "task_assignment")
    )


UNASSIGNED_OCCURRENCES_SQL = f"""
SELECT id, task_id, occurrence_date, status FROM task_occurrence o
WHERE assigned_person_id IS NULL
  AND NOT EXISTS (SELECT 1 FROM task_assignment a WHERE {_COVERS})
"""


def unassigned_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Stored occurrences nobody is responsible for."""
    return schedule.unassigned_occurrences(_t(spark, root, "task_occurrence"), _t(spark, root, "task_assignment"))


ASSIGNMENT_OVERLAPS_SQL = """
SELECT a.task_id, a.id AS left_id, b.id AS right_id, a.person_id = b.person_id AS same_person
FROM task_assignment a JOIN task_assignment b ON a.task_id = b.task_id AND a.id < b.id
WHERE a.assigned_from IS NOT NULL AND b.assigned_from IS NOT NULL
  AND (a.assigned_to IS NULL OR a.assigned_from <= a.assigned_to)
  AND (b.assigned_to IS NULL OR b.assigned_from <= b.assigned_to)
  AND (b.assigned_to IS NULL OR a.assigned_from <= b.assigned_to)
  AND (a.assigned_to IS NULL OR b.assigned_from <= a.assigned_to)
"""


def assignment_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of assignment windows on one task that share a day."""
    return schedule.assignment_overlaps(_t(spark, root, "task_assignment"))


OCCURRENCE_DRIFT_SQL = f"""
WITH e AS ({EXPAND_OCCURRENCES_SQL}),
s AS (SELECT task_id, occurrence_date, count(*) AS n FROM task_occurrence
      WHERE task_id IS NOT NULL GROUP BY task_id, occurrence_date)
SELECT task_id, occurrence_date, 'missing' AS drift, 0 AS stored_rows FROM e
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.task_id = e.task_id AND s.occurrence_date = e.occurrence_date)
UNION ALL
SELECT task_id, occurrence_date, 'unexpected', n FROM s
WHERE NOT EXISTS (SELECT 1 FROM e WHERE s.task_id = e.task_id AND s.occurrence_date = e.occurrence_date)
UNION ALL
SELECT task_id, occurrence_date, 'duplicate', n FROM s WHERE n > 1
"""


def occurrence_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored occurrences against their rules: missing, unexpected and duplicate dates."""
    return schedule.occurrence_drift(_t(spark, root, "task"), _t(spark, root, "task_occurrence"))


TASK_STATUS_SUMMARY_SQL = """
SELECT t.id AS task_id, count(o.id) AS total,
       count(o.id) FILTER (WHERE o.status = 'Not Started') AS not_started,
       count(o.id) FILTER (WHERE o.status = 'In Progress') AS in_progress,
       count(o.id) FILTER (WHERE o.status = 'Completed') AS completed,
       count(o.id) FILTER (WHERE o.status IS NULL
                            OR o.status NOT IN ('Not Started', 'In Progress', 'Completed')) AS other
FROM task t LEFT JOIN task_occurrence o ON o.task_id = t.id
GROUP BY t.id
"""


def task_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Progress per task by occurrence status."""
    return schedule.task_status_summary(_t(spark, root, "task"), _t(spark, root, "task_occurrence"))


OCCURRENCES_DUE_BETWEEN_SQL = f"""
SELECT id, task_id, occurrence_date, status, assigned_person_id, completed_at FROM task_occurrence
WHERE occurrence_date BETWEEN DATE '{DUE_FIRST_DAY}' AND DATE '{DUE_LAST_DAY}' AND status = '{DUE_STATUS}'
ORDER BY occurrence_date, task_id NULLS LAST, id
"""


def occurrences_due_between(spark: SparkSession, root: str, first_day: str = DUE_FIRST_DAY,
                            last_day: str = DUE_LAST_DAY, status: str | None = DUE_STATUS) -> DataFrame:
    """Occurrences due in a date range, optionally of one status (by default the first quarter
    of 2026, not started)."""
    return schedule.occurrences_due_between(_t(spark, root, "task_occurrence"), first_day, last_day, status)


LATEST_STATUS_PER_OCCURRENCE_SQL = """
WITH v AS (SELECT DISTINCT * FROM status_change
           WHERE status IN ('Not Started', 'In Progress', 'Completed')),
r AS (SELECT occurrence_id, status, changed_at, change_id,
             row_number() OVER (PARTITION BY occurrence_id ORDER BY changed_at DESC, change_id DESC) AS rn,
             count(DISTINCT change_id) OVER (PARTITION BY occurrence_id) AS changes_applied
      FROM v)
SELECT occurrence_id, status, changed_at, change_id, changes_applied FROM r WHERE rn = 1
"""


def latest_status_per_occurrence(spark: SparkSession, root: str) -> DataFrame:
    """Each occurrence's status after its last valid change, from the change feed alone."""
    return schedule.latest_status_per_occurrence(_t(spark, root, "status_change"))


PERSON_SCHEDULE_SQL = f"""
WITH p AS {_BUSIEST_ASSIGNEE_SQL},
r AS (SELECT o.id FROM task_occurrence o WHERE o.assigned_person_id = (SELECT * FROM p)
      UNION
      SELECT o.id FROM task_occurrence o JOIN task_assignment a ON {_COVERS}
      WHERE o.assigned_person_id IS NULL AND a.person_id = (SELECT * FROM p))
SELECT o.id, o.task_id, o.occurrence_date, o.status, o.completed_at, t.title
FROM task_occurrence o JOIN r ON r.id = o.id LEFT JOIN task t ON t.id = o.task_id
WHERE o.occurrence_date BETWEEN DATE '{SCHEDULE_FIRST_DAY}' AND DATE '{SCHEDULE_LAST_DAY}'
ORDER BY o.occurrence_date, o.id
"""


def person_schedule(spark: SparkSession, root: str, person_id: int | None = None,
                    first_day: str = SCHEDULE_FIRST_DAY, last_day: str = SCHEDULE_LAST_DAY) -> DataFrame:
    """A person's occurrences between two dates with task titles; by default the most assigned
    person over the first half of 2026."""
    asg = _t(spark, root, "task_assignment")
    if person_id is None:
        person_id = busiest_key(asg, "person_id")
    return schedule.person_schedule(
        _t(spark, root, "task_occurrence"), asg, _t(spark, root, "task"), person_id, first_day, last_day
    )


APPLY_STATUS_CHANGES_SQL = f"""
WITH v AS (SELECT * FROM status_change WHERE status IN ('Not Started', 'In Progress', 'Completed')),
l AS (SELECT occurrence_id, status,
             row_number() OVER (PARTITION BY occurrence_id ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM v),
c AS (SELECT DISTINCT occurrence_id FROM v WHERE status = 'Completed')
SELECT o.id, o.task_id, o.occurrence_date, coalesce(l.status, o.status) AS status, o.assigned_person_id,
       CASE WHEN c.occurrence_id IS NOT NULL THEN {_MIDNIGHT.replace('occurrence_date', 'o.occurrence_date')}
            ELSE o.completed_at END AS completed_at
FROM task_occurrence o
LEFT JOIN l ON l.occurrence_id = o.id AND l.rn = 1
LEFT JOIN c ON c.occurrence_id = o.id
"""

MATERIALIZE_OCCURRENCES_SQL = f"""
WITH e AS ({EXPAND_OCCURRENCES_SQL}),
m AS (SELECT * FROM e WHERE NOT EXISTS (
        SELECT 1 FROM task_occurrence o WHERE o.task_id = e.task_id AND o.occurrence_date = e.occurrence_date))
SELECT (SELECT coalesce(max(id), 0) FROM task_occurrence)
         + row_number() OVER (ORDER BY task_id, occurrence_date) AS id,
       task_id, occurrence_date, 'Not Started' AS status,
       CAST(NULL AS BIGINT) AS assigned_person_id, CAST(NULL AS TIMESTAMPTZ) AS completed_at
FROM m
"""


def first_new_id(occurrence: DataFrame):
    """The next free occurrence id, as a scalar column: largest stored id plus one, or 1."""
    return occurrence.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()


OVERDUE_AS_OF = "2027-01-01"

OVERDUE_OCCURRENCES_SQL = f"""
WITH late AS (SELECT * FROM task_occurrence
              WHERE occurrence_date < DATE '{OVERDUE_AS_OF}' AND (status IS NULL OR status <> 'Completed')),
r AS (SELECT id AS occurrence_id, assigned_person_id AS person_id FROM late WHERE assigned_person_id IS NOT NULL
      UNION
      SELECT o.id, a.person_id FROM late o LEFT JOIN task_assignment a ON {_COVERS}
      WHERE o.assigned_person_id IS NULL)
SELECT l.id, l.task_id, l.occurrence_date, l.status, r.person_id,
       CAST(DATE '{OVERDUE_AS_OF}' - l.occurrence_date AS INTEGER) AS days_overdue
FROM late l JOIN r ON r.occurrence_id = l.id
"""


def overdue_occurrences(spark: SparkSession, root: str, as_of: str = OVERDUE_AS_OF) -> DataFrame:
    """Occurrences due before a day and not completed, with who is responsible for each."""
    return schedule.overdue_occurrences(
        _t(spark, root, "task_occurrence"), _t(spark, root, "task_assignment"), as_of
    )


EARLY_COMPLETIONS_SQL = """
SELECT c.change_id, c.occurrence_id, o.task_id, c.changed_by, o.occurrence_date, c.changed_at,
       o.occurrence_date - CAST(c.changed_at AT TIME ZONE 'UTC' AS DATE) AS days_early
FROM (SELECT DISTINCT * FROM status_change WHERE status = 'Completed') c
JOIN task_occurrence o ON o.id = c.occurrence_id
WHERE CAST(c.changed_at AT TIME ZONE 'UTC' AS DATE) < o.occurrence_date
"""


def early_completions(spark: SparkSession, root: str) -> DataFrame:
    """Completions recorded on a day before the occurrence was due."""
    return task_history.early_completions(_t(spark, root, "status_change"), _t(spark, root, "task_occurrence"))


ASSIGNMENT_HANDOVERS_SQL = """
SELECT id AS assignment_id, task_id, before AS from_person_id, person_id AS to_person_id, assigned_from AS handed_over_on
FROM (SELECT *, lag(person_id) OVER (PARTITION BY task_id
                                     ORDER BY coalesce(assigned_from, DATE '1900-01-01'), id) AS before
      FROM task_assignment) a
WHERE before <> person_id
"""


def assignment_handovers(spark: SparkSession, root: str) -> DataFrame:
    """Assignment windows that give a task to someone other than the window before."""
    return task_history.assignment_handovers(_t(spark, root, "task_assignment"))


OCCURRENCE_HISTORY_SQL = """
WITH valid AS (SELECT DISTINCT occurrence_id, change_id, changed_by, status, changed_at FROM status_change
               WHERE status IN ('Not Started', 'In Progress', 'Completed')),
steps AS (SELECT *, lag(status) OVER (PARTITION BY occurrence_id ORDER BY changed_at, change_id) AS previous_status
          FROM valid),
ended AS (SELECT *, lead(changed_at) OVER (PARTITION BY occurrence_id ORDER BY changed_at, change_id) AS ended_at
          FROM steps WHERE previous_status IS NULL OR previous_status <> status)
SELECT occurrence_id, change_id, changed_by, previous_status, status, changed_at AS started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(changed_at)) // 1000000 AS seconds
FROM ended
"""

REGENERATE_OCCURRENCES_SQL = f"""
WITH e AS ({EXPAND_OCCURRENCES_SQL})
SELECT id, task_id, occurrence_date, status, assigned_person_id, completed_at FROM task_occurrence o
WHERE NOT coalesce(status = 'Not Started' AND completed_at IS NULL
    AND task_id IN (SELECT id FROM task WHERE recurrence = 'none'
                    OR (recurrence IN ('daily', 'weekly', 'monthly') AND recurrence_count IS NOT NULL))
    AND NOT EXISTS (SELECT 1 FROM e WHERE e.task_id = o.task_id AND e.occurrence_date = o.occurrence_date), false)
UNION ALL
SELECT id, task_id, occurrence_date, status, assigned_person_id, completed_at FROM ({MATERIALIZE_OCCURRENCES_SQL}) m
"""

# Brute force: every occurrence is looked at on every day from its due date on.
DAILY_TASK_PROGRESS_SQL = """
WITH valid AS (
  SELECT DISTINCT c.occurrence_id, c.change_id, c.status, c.changed_at, CAST(c.changed_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM status_change c JOIN task_occurrence o ON o.id = c.occurrence_id
  WHERE c.status IN ('Not Started', 'In Progress', 'Completed')),
days AS (SELECT occurrence_date AS day FROM task_occurrence UNION SELECT day FROM valid),
ended AS (
  SELECT d.day, o.id, coalesce(arg_max(v.status, (v.changed_at, v.change_id)), o.status) AS status
  FROM days d JOIN task_occurrence o ON o.occurrence_date <= d.day
  LEFT JOIN valid v ON v.occurrence_id = o.id AND v.day <= d.day
  GROUP BY d.day, o.id, o.status)
SELECT d.day, count(e.id) AS due, count(*) FILTER (WHERE status = 'Not Started') AS not_started,
       count(*) FILTER (WHERE status = 'In Progress') AS in_progress,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status NOT IN ('Not Started', 'In Progress', 'Completed')) AS other
FROM days d LEFT JOIN ended e ON e.day = d.day GROUP BY d.day
"""


def daily_task_progress(spark: SparkSession, root: str) -> DataFrame:
    """For each day, how much of the work due by then was completed, in progress or not started."""
    return task_history.daily_task_progress(_t(spark, root, "task_occurrence"), _t(spark, root, "status_change"))
