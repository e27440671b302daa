"""How tasks went over time: status transitions, early completions, handovers, and what a rule change alters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretide.functions.columns import is_valid_status, utc_day
from caretide.model import ASSIGNMENT_OPEN_START
from caretide.operators.ordered import last_before
from caretide.operators.schedule import OCCURRENCE_COLUMNS, expand_occurrences, missing_occurrences, new_occurrence_rows

_MICROS_PER_DAY = 86_400_000_000


def occurrence_history(status_change: DataFrame) -> DataFrame:
    """Every status transition of each occurrence, with the status before it and the time until the next.

    Built from the valid changes of the feed, in order of ``changed_at`` and then ``change_id``,
    however they arrived; repeated rows count once. A change to the status already held is no
    transition. ``seconds`` and ``ended_at`` are NULL while a status lasts.
    """
    changes = status_change.where(is_valid_status("status")).select(
        "occurrence_id", "change_id", "changed_by", "status", F.col("changed_at").alias("started_at")).distinct()
    day = F.expr(f"unix_micros(started_at) div {_MICROS_PER_DAY}")
    order = ["started_at", "change_id"]
    seen = last_before(changes, "occurrence_id", day, order, F.col("status"), "previous_status")
    transitions = seen.where(F.col("previous_status").isNull() | (F.col("previous_status") != F.col("status")))
    timed = last_before(transitions, "occurrence_id", day, order, F.col("started_at"), "ended_at", backward=True)
    return timed.select(
        "occurrence_id", "change_id", "changed_by", "previous_status", "status", "started_at", "ended_at",
        F.expr("(unix_micros(ended_at) - unix_micros(started_at)) div 1000000").alias("seconds"))


def early_completions(status_change: DataFrame, occurrence: DataFrame) -> DataFrame:
    """Changes to Completed made on a UTC day before the occurrence was due, with the days in between."""
    completed = status_change.where("status = 'Completed'").select(
        "change_id", "occurrence_id", "changed_by", "changed_at").distinct()
    due = occurrence.select(F.col("id").alias("occurrence_id"), "task_id", "occurrence_date")
    return completed.join(due, "occurrence_id").withColumn("days_early", F.datediff("occurrence_date", utc_day("changed_at"))).where(
        "days_early > 0").select(
        "change_id", "occurrence_id", "task_id", "changed_by", "occurrence_date", "changed_at", "days_early")


def assignment_handovers(assignment: DataFrame) -> DataFrame:
    """Assignment windows that give a task to someone other than the window before them.

    A task's windows follow each other by start, a missing one first, and then by id.
    """
    start = F.coalesce("assigned_from", F.lit(ASSIGNMENT_OPEN_START).cast("date"))
    windows = assignment.withColumn("_start", start)
    handed = last_before(
        windows, "task_id", F.year("_start"), ["_start", "id"], F.col("person_id"), "from_person_id")
    return handed.where("from_person_id != person_id").select(
        F.col("id").alias("assignment_id"), "task_id", "from_person_id", F.col("person_id").alias("to_person_id"),
        F.col("assigned_from").alias("handed_over_on"))


def regenerate_occurrences(task: DataFrame, occurrence: DataFrame) -> DataFrame:
    """The stored occurrences brought in line with the rules of their tasks.

    Dates that a rule calls for and that are not stored are added. A stored date that its rule no
    longer calls for goes only if nobody has begun it: its status is Not Started and it has no completion time.
    Rows stay unchanged where no rule can tell: tasks that are missing, open-ended or of an unknown
    recurrence. New rows get ids above every stored one, so running this on its own result changes
    nothing.
    """
    recurring = F.col("recurrence").isin("daily", "weekly", "monthly") & F.col("recurrence_count").isNotNull()
    ruled = task.where((F.col("recurrence") == "none") | recurring).select(F.col("id").alias("task_id")).distinct()
    untouched = F.col("status").eqNullSafe("Not Started") & F.col("completed_at").isNull()
    uncalled = (
        occurrence.where(untouched).select("task_id", "occurrence_date").distinct().join(ruled, "task_id", "left_semi")
        .join(expand_occurrences(task), ["task_id", "occurrence_date"], "left_anti").withColumn("_uncalled", F.lit(True))
    )
    kept = occurrence.join(uncalled, ["task_id", "occurrence_date"], "left").where(
        F.col("_uncalled").isNull() | ~untouched)
    last_id = occurrence.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return kept.select(*OCCURRENCE_COLUMNS).unionByName(
        new_occurrence_rows(missing_occurrences(task, occurrence), last_id + 1))


def daily_task_progress(occurrence: DataFrame, status_change: DataFrame) -> DataFrame:
    """For each day: the work due by then, and how much of it stood at each status when the day ended.

    Days are those on which an occurrence is due or changed. An occurrence counts from its due day on,
    with the status of its last valid change up to that day, or its stored status without one.

    Each occurrence becomes a few steps (a status gained or lost on a day), which are added up per
    day; only one row a day is left for the running totals.
    """
    daily = status_change.where(is_valid_status("status")).groupBy(
        "occurrence_id", utc_day("changed_at").alias("day")).agg(
        F.max_by("status", F.struct("changed_at", "change_id")).alias("status"))
    changes = daily.groupBy("occurrence_id").agg(F.array_sort(F.collect_list(F.struct("day", "status"))).alias("_changes"))
    dated = occurrence.select("id", "occurrence_date", "status").join(
        changes, F.col("id") == F.col("occurrence_id"), "left").select(
        "occurrence_date", "status",
        F.filter("_changes", lambda c: c["day"] <= F.col("occurrence_date")).alias("_early"),
        F.coalesce(F.filter("_changes", lambda c: c["day"] > F.col("occurrence_date")), F.expr(
            "cast(array() as array<struct<day:date,status:string>>)")).alias("_later"))
    at_first = F.coalesce(F.get("_early", F.size("_early") - 1)["status"], F.col("status"))
    held = dated.withColumn("_held", F.concat(
        F.array(F.struct(F.col("occurrence_date").alias("day"), at_first.alias("status"))), F.col("_later")))

    def step(day, status, n):
        return F.struct(day.alias("day"), status.alias("status"), F.lit(n).alias("n"))

    steps = held.select(F.inline(F.concat(
        F.transform("_held", lambda h: step(h["day"], h["status"], 1)),
        F.zip_with("_later", F.slice("_held", F.lit(1), F.size("_later")), lambda c, h: step(c["day"], h["status"], -1)),
        F.transform(F.coalesce("_early", F.slice("_later", 1, 0)), lambda c: step(c["day"], c["status"], 0)))))
    counts = {"not_started": "Not Started", "in_progress": "In Progress", "completed": "Completed"}
    per_day = steps.groupBy("day").agg(F.sum("n").alias("due"), *[
        F.sum(F.when(F.col("status") == status, F.col("n")).otherwise(0)).alias(name) for name, status in counts.items()])
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", *[F.sum(c).over(until).alias(c) for c in ("due", *counts)]).withColumn(
        "other", F.col("due") - F.col("not_started") - F.col("in_progress") - F.col("completed"))
