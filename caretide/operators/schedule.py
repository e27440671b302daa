"""Recurring tasks: expanding rules into dated occurrences, who is responsible
for each occurrence, and how stored occurrences drift from their rules.

Design notes for scale:

* **Expansion** happens in two steps. Each task is first exploded into
  chunks of at most :data:`CHUNK` dates and the chunks are reshuffled, then
  each chunk is exploded into dates. A task with a huge count therefore
  spreads over many Spark tasks instead of being generated by one.
* **Window matching** (is an occurrence inside an assignment window?) is a
  range condition. Joining on ``task_id`` alone would compare every
  occurrence of a task with every window of that task. Instead every window
  is exploded into the calendar months it covers, capped to the span of the
  occurrence data, and the join key is ``(task_id, month)``: an occurrence
  meets only the windows covering its own month, and each matching pair is
  produced exactly once.
* Status histories are reduced with map-side partial aggregation (``max`` of
  a struct ordered like the history), so an occurrence with very many
  changes costs one row per map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretide.functions.columns import (
    is_valid_status,
    lit_date,
    midnight_utc,
    month_index,
    seeded_pick,
    stamp_if_completed,
)
from caretide.model import OCCURRENCE_STATUSES, RECURRENCE_VALUES
from caretide.operators.keys import consecutive_ids

CHUNK = 1024
OCCURRENCE_COLUMNS = ["id", "task_id", "occurrence_date", "status", "assigned_person_id", "completed_at"]

# Days an assignment window stays open after its occurrence date, per recurrence.
WINDOW_DAYS = {"monthly": 5, "none": 7, "weekly": 6, "daily": 0}


def _nth_date(recurrence: Column, start: Column, n: Column) -> Column:
    """The n-th date (0-based) of a series: days, weeks or calendar months from the start.

    Months are always counted from the start date, so a Jan 31 start gives
    Jan 31, Feb 28 or 29, Mar 31, Apr 30; ``add_months`` clamps to month end.
    """
    return (
        F.when(recurrence == "daily", F.date_add(start, n))
        .when(recurrence == "weekly", F.date_add(start, n * 7))
        .when(recurrence == "monthly", F.add_months(start, n))
        .otherwise(start)
    )


def _explode_series(tasks: DataFrame, length: Column) -> DataFrame:
    """One row per (task, n) for n in 0..length-1; rows with length <= 0 or NULL vanish.

    Two-level explode with a reshuffle in between, so one long series is
    generated by many tasks rather than one.
    """
    sized = tasks.withColumn("_len", length.cast("bigint")).where(F.col("_len") >= 1)
    chunks = sized.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_len") - 1) / CHUNK)))
    ).repartition("task_id", "_chunk")
    lo = F.col("_chunk") * CHUNK
    hi = F.least(lo + CHUNK, F.col("_len")) - 1
    return (
        chunks.withColumn("_n", F.explode(F.sequence(lo, hi)))
        .withColumn("_n", F.col("_n").cast("int"))
        .drop("_chunk", "_len")
    )


def _rule_length(recurrence: Column, count: Column) -> Column:
    """Number of dates a rule calls for: 1 for one-time tasks, the count for recurring ones."""
    return (
        F.when(recurrence == "none", F.lit(1))
        .when(recurrence.isin("daily", "weekly", "monthly"), count)
        .otherwise(F.lit(None))
    )


def expand_occurrences(task: DataFrame, recurrences: tuple[str, ...] = RECURRENCE_VALUES) -> DataFrame:
    """Expand task rules into ``(task_id, occurrence_date)`` rows in one pass.

    ``none`` gives the start date once whatever the count; ``daily``,
    ``weekly`` and ``monthly`` give ``recurrence_count`` dates from the start
    (a NULL, zero or negative count gives nothing); end dates are ignored and
    any other recurrence text gives nothing. ``recurrences`` restricts the
    rules expanded.
    """
    return _expand_rules(task, recurrences).select("task_id", "occurrence_date")


def _expand_rules(task: DataFrame, recurrences: tuple[str, ...] = RECURRENCE_VALUES) -> DataFrame:
    """:func:`expand_occurrences` keeping each row's ``recurrence``."""
    rec = F.col("recurrence")
    tasks = task.where(rec.isin(*recurrences)).select(
        F.col("id").alias("task_id"), "recurrence", "start_date", "recurrence_count"
    )
    series = _explode_series(tasks, _rule_length(rec, F.col("recurrence_count")))
    return series.select(
        "task_id", "recurrence", _nth_date(rec, F.col("start_date"), F.col("_n")).alias("occurrence_date")
    )


def occurrences_monthly(task: DataFrame) -> DataFrame:
    return expand_occurrences(task, ("monthly",))


def occurrences_once(task: DataFrame) -> DataFrame:
    return expand_occurrences(task, ("none",))


def occurrences_daily(task: DataFrame) -> DataFrame:
    return expand_occurrences(task, ("daily",))


def occurrences_weekly(task: DataFrame) -> DataFrame:
    return expand_occurrences(task, ("weekly",))


def _dates_until(recurrence: Column, start: Column, last: Column) -> Column:
    """How many dates of the series fall on or before ``last`` (0 if ``last`` < start)."""
    days = F.datediff(last, start)
    months = (F.year(last) - F.year(start)) * 12 + F.month(last) - F.month(start)
    whole_months = F.when(F.add_months(start, months) > last, months - 1).otherwise(months)
    n = (
        F.when(recurrence == "daily", days + 1)
        .when(recurrence == "weekly", F.floor(days / 7) + 1)
        .when(recurrence == "monthly", whole_months + 1)
        .otherwise(F.lit(1))
    )
    return F.when(last < start, F.lit(0)).otherwise(n)


def occurrences_bounded(task: DataFrame, until: str | dt.date) -> DataFrame:
    """Expand every task up to the horizon ``until``, honouring counts and end dates.

    A series stops at the earliest of its count (ignored for one-time tasks),
    its end date and the horizon, all inclusive. A count of zero or less, or
    an end date before the start, gives nothing; open-ended series run to the
    horizon; other recurrence text gives nothing.
    """
    rec = F.col("recurrence")
    start = F.col("start_date")
    horizon = lit_date(until)
    by_count = F.when(rec != "none", F.col("recurrence_count"))
    by_end = F.when(
        F.col("recurrence_end_date").isNotNull(), _dates_until(rec, start, F.col("recurrence_end_date"))
    )
    by_horizon = _dates_until(rec, start, horizon)
    length = F.least(by_count, by_end, by_horizon)
    tasks = task.where(rec.isin(*RECURRENCE_VALUES)).select(
        F.col("id").alias("task_id"), "recurrence", "start_date", "recurrence_count", "recurrence_end_date"
    )
    return _explode_series(tasks, length).select(
        "task_id", _nth_date(rec, start, F.col("_n")).alias("occurrence_date")
    )


# ---------------------------------------------------------------------------
# The completion rule


def stamp_completion(occurrence: DataFrame) -> DataFrame:
    """Completed occurrences get ``completed_at`` = midnight UTC of their date; others keep theirs."""
    return occurrence.select(
        *[
            stamp_if_completed("status", "occurrence_date", "completed_at").alias(c)
            if c == "completed_at" else F.col(c)
            for c in OCCURRENCE_COLUMNS
        ]
    )


def update_status(occurrence: DataFrame, status: str | Column) -> DataFrame:
    """Set every occurrence's status, then apply the completion rule."""
    s = status if isinstance(status, Column) else F.lit(status)
    return stamp_completion(occurrence.withColumn("status", s))


def random_status(seed: int) -> Column:
    """A status drawn uniformly from the three occurrence statuses, per occurrence id.

    A seeded hash of the id rather than ``rand()``, so the draw is the same
    on every retry and for any partitioning; for ``update_status``.
    """
    statuses = F.array(*[F.lit(s) for s in OCCURRENCE_STATUSES])
    return F.element_at(statuses, seeded_pick(F.lit(len(OCCURRENCE_STATUSES)), seed, "status", "id"))


def stamp_mismatches(occurrence: DataFrame) -> DataFrame:
    """Completed occurrences whose stamp is missing or not midnight UTC of their date."""
    expected = midnight_utc("occurrence_date")
    return occurrence.where(
        (F.col("status") == "Completed")
        & (F.col("completed_at").isNull() | (F.col("completed_at") != expected))
    ).select("id", "occurrence_date", "completed_at", expected.alias("expected_at"))


# ---------------------------------------------------------------------------
# Responsibility: per-occurrence assignees and assignment windows


def _window_months(assignment: DataFrame, spans: DataFrame) -> DataFrame:
    """Assignment windows, one row per calendar month in which they can match.

    ``spans`` holds the first and last day of interest of each task. A window
    is capped to the span of its own task, so open and very long windows stay
    short and a far-off date of one task costs the others nothing. Windows with
    a NULL start, or that end before they start, are dropped.
    """
    lo = F.greatest("assigned_from", "_first")
    hi = F.least(F.coalesce("assigned_to", "_last"), "_last")
    return (
        assignment.join(spans, "task_id")
        .where(F.col("assigned_from").isNotNull() & (lo <= hi))
        .withColumn("_month", F.explode(F.sequence(month_index(lo), month_index(hi))))
        .drop("_first", "_last")
    )


def covering_windows(occurrence: DataFrame, assignment: DataFrame, how: str = "inner") -> DataFrame:
    """Pairs of an occurrence and an assignment window of its task that holds its date.

    Windows are inclusive; a NULL end is open and a NULL start never
    matches. Overlapping or repeated windows give one pair each. With
    ``how="left"`` every occurrence is kept, with NULL assignment columns when
    no window holds it. Output: the occurrence's columns plus
    ``assignment_id`` and ``person_id``.
    """
    spans = occurrence.groupBy("task_id").agg(
        F.min("occurrence_date").alias("_first"), F.max("occurrence_date").alias("_last"))
    windows = _window_months(
        assignment.select(F.col("id").alias("assignment_id"), "task_id", "person_id", "assigned_from", "assigned_to"),
        spans,
    ).withColumnRenamed("task_id", "_task")
    occ = occurrence.withColumn("_month", month_index("occurrence_date"))
    cond = (
        (occ["task_id"] == windows["_task"])
        & (occ["_month"] == windows["_month"])
        & (occ["occurrence_date"] >= windows["assigned_from"])
        & (windows["assigned_to"].isNull() | (occ["occurrence_date"] <= windows["assigned_to"]))
    )
    joined = occ.join(windows, cond, how)
    return joined.select(*[occ[c] for c in occurrence.columns], "assignment_id", "person_id")


def responsibilities(occurrence: DataFrame, assignment: DataFrame) -> DataFrame:
    """Who is responsible for each occurrence: ``(occurrence_id, person_id)`` plus the occurrence.

    The per-occurrence assignee alone when set; otherwise everyone whose
    window on the task holds the date; one row with a NULL person when
    nobody applies. Pairs are distinct.
    """
    direct = occurrence.where(F.col("assigned_person_id").isNotNull()).select(
        F.col("id").alias("occurrence_id"), F.col("assigned_person_id").alias("person_id"), "status"
    )
    open_ = occurrence.where(F.col("assigned_person_id").isNull())
    windowed = covering_windows(open_, assignment, "left").select(
        F.col("id").alias("occurrence_id"), "person_id", "status"
    )
    return direct.unionByName(windowed).distinct()


def effective_assignees(occurrence: DataFrame, assignment: DataFrame) -> DataFrame:
    """Distinct ``(occurrence_id, person_id)`` pairs of responsibility, NULL when nobody applies."""
    return responsibilities(occurrence, assignment).select("occurrence_id", "person_id").distinct()


def person_workload(person: DataFrame, occurrence: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per person: distinct occurrences they are responsible for, and how many are Completed."""
    load = (
        responsibilities(occurrence, assignment)
        .where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_if(F.col("status") == "Completed").alias("completed"),
        )
    )
    return (
        person.select(F.col("id").alias("person_id"))
        .join(load, "person_id", "left")
        .select(
            "person_id",
            F.coalesce("occurrences", F.lit(0)).alias("occurrences"),
            F.coalesce("completed", F.lit(0)).alias("completed"),
        )
    )


def unassigned_occurrences(occurrence: DataFrame, assignment: DataFrame) -> DataFrame:
    """Occurrences with no per-occurrence assignee and no window holding their date."""
    open_ = occurrence.where(F.col("assigned_person_id").isNull()).select(
        "id", "task_id", "occurrence_date", "status"
    )
    covered = covering_windows(open_, assignment).select("id").distinct()
    return open_.join(covered, "id", "left_anti")


def occurrences_in_assignment(occurrence: DataFrame, assignment: DataFrame, person_id: int) -> DataFrame:
    """Occurrences inside the windows of one person, once per matching window, oldest first."""
    mine = assignment.where(F.col("person_id") == F.lit(person_id))
    return (
        covering_windows(occurrence.select(*OCCURRENCE_COLUMNS), mine)
        .select(*OCCURRENCE_COLUMNS)
        .orderBy(F.asc_nulls_last("occurrence_date"))
    )


def person_task_history(occurrence: DataFrame, task: DataFrame, person_id: int) -> DataFrame:
    """Occurrences assigned directly to one person, with the task title, newest first."""
    titles = task.select(F.col("id").alias("task_id"), "title")
    return (
        occurrence.where(F.col("assigned_person_id") == F.lit(person_id))
        .select(*OCCURRENCE_COLUMNS)
        .join(titles, "task_id")
        .select(*OCCURRENCE_COLUMNS, "title")
        .orderBy(F.desc_nulls_last("occurrence_date"))
    )


def person_schedule(occurrence: DataFrame, assignment: DataFrame, task: DataFrame, person_id: int,
                    first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """Every occurrence one person is responsible for between two dates, with its task title.

    The date range is applied before any join, so it reaches the scan.
    """
    p = F.lit(person_id)
    in_range = occurrence.where(
        F.col("occurrence_date").between(lit_date(first_day), lit_date(last_day))
    ).select(*OCCURRENCE_COLUMNS)
    direct = in_range.where(F.col("assigned_person_id") == p)
    windowed = covering_windows(
        in_range.where(F.col("assigned_person_id").isNull()),
        assignment.where(F.col("person_id") == p),
    ).select(*OCCURRENCE_COLUMNS)
    mine = direct.unionByName(windowed).dropDuplicates(["id"])
    titles = task.select(F.col("id").alias("task_id"), "title").dropDuplicates(["task_id"])
    return (
        mine.join(titles, "task_id", "left")
        .select("id", "task_id", "occurrence_date", "status", "completed_at", "title")
        .orderBy("occurrence_date", "id")
    )


def occurrences_due_between(occurrence: DataFrame, first_day: str | dt.date, last_day: str | dt.date,
                            status: str | None = None) -> DataFrame:
    """Occurrences due in an inclusive date range, optionally of one exact status."""
    cond = F.col("occurrence_date").between(lit_date(first_day), lit_date(last_day))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    return (
        occurrence.where(cond)
        .select(*OCCURRENCE_COLUMNS)
        .orderBy("occurrence_date", F.asc_nulls_last("task_id"), "id")
    )


def assignment_overlaps(assignment: DataFrame) -> DataFrame:
    """Pairs of windows on one task sharing at least one day (left_id < right_id).

    Windows with a NULL start are ignored; a NULL end runs forever. Of two
    overlapping windows the earlier one covers the first day of the later one,
    so the earlier is spread over its months, up to the last start on its task,
    and meets the later one in its first month only: each pair is compared once.
    """
    valid = assignment.where(F.col("assigned_from").isNotNull()).select(
        "id", "task_id", "person_id", "assigned_from", "assigned_to"
    )
    spans = valid.groupBy("task_id").agg(
        F.min("assigned_from").alias("_first"), F.max("assigned_from").alias("_last"))
    a = _window_months(valid, spans).alias("a")
    b = valid.where(F.col("assigned_to").isNull() | (F.col("assigned_from") <= F.col("assigned_to"))).withColumn(
        "_month", month_index("assigned_from")).alias("b")
    cond = (
        (F.col("a.task_id") == F.col("b.task_id"))
        & (F.col("a._month") == F.col("b._month"))
        & (F.col("a.id") != F.col("b.id"))
        & (F.struct("a.assigned_from", "a.id") < F.struct("b.assigned_from", "b.id"))
        & (F.col("a.assigned_to").isNull() | (F.col("b.assigned_from") <= F.col("a.assigned_to")))
    )
    return a.join(b, cond).select(
        F.col("a.task_id").alias("task_id"),
        F.least("a.id", "b.id").alias("left_id"),
        F.greatest("a.id", "b.id").alias("right_id"),
        (F.col("a.person_id") == F.col("b.person_id")).alias("same_person"),
    )


# ---------------------------------------------------------------------------
# Stored occurrences against their rules


def occurrence_drift(task: DataFrame, occurrence: DataFrame) -> DataFrame:
    """Reconcile stored occurrences with the rules: missing, unexpected and duplicate dates.

    One full outer join of the expected pairs with the stored pair counts.
    """
    expected = expand_occurrences(task).withColumn("_expected", F.lit(True))
    stored = (
        occurrence.where(F.col("task_id").isNotNull())
        .groupBy("task_id", "occurrence_date")
        .agg(F.count(F.lit(1)).alias("stored_rows"))
    )
    both = expected.join(stored, ["task_id", "occurrence_date"], "full")
    n = F.coalesce(F.col("stored_rows"), F.lit(0))
    labels = F.array_compact(
        F.array(
            F.when(F.col("stored_rows").isNull(), F.lit("missing")),
            F.when(F.col("_expected").isNull(), F.lit("unexpected")),
            F.when(n > 1, F.lit("duplicate")),
        )
    )
    return both.select(
        "task_id", "occurrence_date", F.explode(labels).alias("drift"), n.cast("bigint").alias("stored_rows")
    )


def task_status_summary(task: DataFrame, occurrence: DataFrame) -> DataFrame:
    """Per task: stored occurrences in total and by exact status, with the rest as ``other``."""
    s = F.col("status")
    counts = occurrence.where(F.col("task_id").isNotNull()).groupBy("task_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "Not Started").alias("not_started"),
        F.count_if(s == "In Progress").alias("in_progress"),
        F.count_if(s == "Completed").alias("completed"),
        F.count_if(s.isNull() | ~s.isin(*OCCURRENCE_STATUSES)).alias("other"),
    )
    cols = ["total", "not_started", "in_progress", "completed", "other"]
    return (
        task.select(F.col("id").alias("task_id"))
        .join(counts, "task_id", "left")
        .select("task_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in cols])
    )


# ---------------------------------------------------------------------------
# The status change feed


def _change_order() -> Column:
    """Orders changes as they apply: by changed_at, ties by the larger change_id last."""
    return F.struct(F.col("changed_at").alias("changed_at"), F.col("change_id").alias("change_id"),
                    F.col("status").alias("status"))


def latest_status_per_occurrence(status_change: DataFrame) -> DataFrame:
    """From the change feed alone: each occurrence's status after its last valid change."""
    valid = status_change.where(is_valid_status("status"))
    return (
        valid.groupBy("occurrence_id")
        .agg(F.max(_change_order()).alias("_last"), F.count_distinct("change_id").alias("changes_applied"))
        .select("occurrence_id", "_last.status", "_last.changed_at", "_last.change_id", "changes_applied")
    )


def change_summary(status_change: DataFrame) -> DataFrame:
    """Per occurrence: the last valid change's status and whether any valid change completed it.

    Both parts are associative (``max``), so summaries of separate slices of
    the feed merge into the summary of the whole, in any order and with
    repeated rows counted once.
    """
    valid = status_change.where(is_valid_status("status"))
    return valid.groupBy("occurrence_id").agg(
        F.max(_change_order()).alias("last_change"),
        F.max(F.col("status") == "Completed").alias("any_completed"),
    )


def apply_change_summary(occurrence: DataFrame, summary: DataFrame, how: str = "left") -> DataFrame:
    """Apply per-occurrence change summaries to stored occurrences.

    The status becomes that of the last change; the stamp becomes midnight
    UTC of the occurrence date if any change completed it, otherwise it is
    kept. Occurrences without changes are unchanged, or left out with
    ``how="inner"``; summaries for unknown occurrences match nothing.
    """
    s = summary.withColumnRenamed("occurrence_id", "id")
    joined = occurrence.select(*OCCURRENCE_COLUMNS).join(s, "id", how)
    return joined.select(
        "id", "task_id", "occurrence_date",
        F.coalesce(F.col("last_change.status"), F.col("status")).alias("status"),
        "assigned_person_id",
        F.when(F.col("any_completed"), midnight_utc("occurrence_date"))
        .otherwise(F.col("completed_at")).alias("completed_at"),
    )


def apply_status_changes(occurrence: DataFrame, status_change: DataFrame) -> DataFrame:
    """Merge the whole change feed into the stored occurrences."""
    return apply_change_summary(occurrence, change_summary(status_change))


def invalid_changes(status_change: DataFrame) -> DataFrame:
    """Changes whose status is not one of the three occurrence statuses."""
    return status_change.where(F.col("status").isNull() | ~is_valid_status("status"))


def changes_for_missing_occurrences(status_change: DataFrame, occurrence: DataFrame) -> DataFrame:
    """Changes naming an occurrence id that is not stored."""
    ids = occurrence.select(F.col("id").alias("occurrence_id")).distinct()
    return status_change.join(ids, "occurrence_id", "left_anti")


def rejected_changes(status_change: DataFrame, occurrence: DataFrame) -> DataFrame:
    """Changes that cannot be applied: an invalid status, or an occurrence that is not stored.

    The stored ids are never broadcast: a stream is planned by the size of their compressed files, and would
    gather them in the driver for each micro-batch.
    """
    stored = occurrence.select(F.col("id").alias("occurrence_id")).distinct().withColumn("_stored", F.lit(True))
    return (
        status_change.join(stored.hint("merge"), "occurrence_id", "left")
        .where(F.col("_stored").isNull() | F.col("status").isNull() | ~is_valid_status("status"))
        .select(*status_change.columns)
    )


# ---------------------------------------------------------------------------
# Planning new occurrences and windows


def missing_occurrences(task: DataFrame, occurrence: DataFrame) -> DataFrame:
    """Expected ``(task_id, occurrence_date)`` pairs that are not stored yet."""
    stored = occurrence.where(F.col("task_id").isNotNull()).select("task_id", "occurrence_date").distinct()
    return expand_occurrences(task).join(stored, ["task_id", "occurrence_date"], "left_anti")


def new_occurrence_rows(missing: DataFrame, first_id: Column | int) -> DataFrame:
    """Occurrence rows for ``missing`` pairs, ids consecutive from ``first_id`` in (task, date) order."""
    numbered = consecutive_ids(missing, [F.asc("task_id"), F.asc("occurrence_date")], first_id, "id")
    return numbered.select(
        "id", "task_id", "occurrence_date",
        F.lit("Not Started").alias("status"),
        F.lit(None).cast("bigint").alias("assigned_person_id"),
        F.lit(None).cast("timestamp").alias("completed_at"),
    )


def assign_schedule(task: DataFrame, person: DataFrame, seed: int = 0) -> DataFrame:
    """One assignment window per expected occurrence, given to a uniformly drawn person.

    The window starts on the occurrence date and stays open 5 days for
    monthly, 7 for one-time, 6 for weekly and 0 for daily tasks. Persons are
    numbered 1..N with consecutive keys and each window draws a number from a
    seeded hash of its task and date, so draws are independent per row and
    repeat exactly on retries. The draw is joined to the numbered persons;
    Spark broadcasts that side only when its measured size allows. Rows come
    in no particular order.
    """
    numbered = consecutive_ids(person.select("id").distinct(), [F.asc("id")], 1, "_pick")
    head_count = numbered.agg(F.max("_pick")).scalar()
    expected = _expand_rules(task)
    days = F.coalesce(*[F.when(F.col("recurrence") == r, F.lit(d)) for r, d in WINDOW_DAYS.items()])
    windows = expected.select(
        "task_id",
        F.col("occurrence_date").alias("assigned_from"),
        F.date_add("occurrence_date", days).alias("assigned_to"),
        seeded_pick(head_count, seed, "assign_schedule", "task_id", "occurrence_date").alias("_pick"),
    )
    return windows.join(numbered, "_pick").select(
        "task_id", F.col("id").alias("person_id"), "assigned_from", "assigned_to")


def overdue_occurrences(occurrence: DataFrame, assignment: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Occurrences due before ``as_of`` whose status is not exactly Completed, with who is responsible.

    One row per (occurrence, responsible person), person NULL when nobody
    applies, and ``days_overdue`` counted from the due date to ``as_of``.
    The date filter is applied before the window join, so it reaches the scan.
    """
    day = lit_date(as_of)
    late = occurrence.where(
        (F.col("occurrence_date") < day) & (F.col("status").isNull() | (F.col("status") != "Completed"))
    ).select(*OCCURRENCE_COLUMNS)
    who = responsibilities(late, assignment).select("occurrence_id", "person_id")
    return (
        late.join(who.withColumnRenamed("occurrence_id", "id"), "id")
        .select("id", "task_id", "occurrence_date", "status", "person_id",
                F.datediff(day, F.col("occurrence_date")).alias("days_overdue"))
    )
