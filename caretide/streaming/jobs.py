"""Streaming versions of the clinical and task jobs.

Each ``start_*`` function reads new files from a source folder as a stream,
starts the streaming query (or queries) and returns them; each ``*_view``
function reads the current result. Results are kept in keyed upsert tables
(:mod:`caretide.streaming.upserts`) or exactly-once Parquet file sinks, and
all other state lives in the checkpoint folder, so a stopped stream restarts where
it left off without losing or repeating input.

Late rows are never dropped: no watermark bounds the state, because a late
encounter or status change must still change the answer. State is kept in
RocksDB, outside the heap, whatever the session's own setting.

Arguments shared by the ``start_*`` functions:

* ``source_dir``: folder where new Parquet files of the input arrive;
* ``out_dir``: folder of the results, with checkpoints under ``_checkpoints``;
* ``available_now``: process what is there in micro-batches, then stop
  (otherwise run continuously, every ``interval``);
* ``files_per_batch``: files read per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from caretide.functions.columns import neg_epoch_micros, yearmonth
from caretide.model import ENCOUNTER, MEDICATION_REQUEST, OBSERVATION, STATUS_CHANGE_SCHEMA, TASK, TASK_OCCURRENCE
from caretide.operators import integrity, schedule
from caretide.operators.cohorts import first_two_visits, with_retention
from caretide.session import RECOMMENDED
from caretide.sources.tables import append_batch, read_append_table
from caretide.streaming.upserts import compact, read_history, read_latest


def _source(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _start(writer, name: str, out_dir: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{out_dir}/_checkpoints/{name}").queryName(
        f"{name}_{abs(hash(out_dir)) % 10**8}"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    conf = SparkSession.active().conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, RECOMMENDED[_STATE_STORE])
    try:
        return writer.start()  # the query keeps the settings it starts with
    finally:
        conf.set(_STATE_STORE, before)


def _upsert_sink(table_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table_dir, batch_id)

    return sink


# ---------------------------------------------------------------------------
# Status change feed into the occurrence table


def start_status_changes(spark: SparkSession, source_dir: str, occurrence: DataFrame, out_dir: str,
                         available_now: bool = True, files_per_batch: int = 1,
                         interval: str = "1 minute") -> list[StreamingQuery]:
    """Apply status changes as they arrive, upserting each changed occurrence by id.

    The per-occurrence change summary (last change by changed_at, ties by
    the larger change id; whether any change completed it) is a streaming
    aggregate held in the state store, so a late change still lands in the
    right place and an older late change never overrides a newer one. Each
    micro-batch joins the summaries it changed to the stored ``occurrence``
    rows and upserts those, with completion stamps, into
    ``out_dir/task_occurrence``. Changes with an invalid status or for an
    occurrence that is not stored go to ``out_dir/status_change_quarantine``.
    """
    feed = _source(spark, source_dir, STATUS_CHANGE_SCHEMA, files_per_batch)

    def upsert(summary: DataFrame, batch_id: int) -> None:
        changed = schedule.apply_change_summary(occurrence, summary, "inner")
        append_batch(changed, f"{out_dir}/task_occurrence", batch_id)

    merge = _start(
        schedule.change_summary(feed).writeStream.outputMode("update").foreachBatch(upsert),
        "status_changes", out_dir, available_now, interval,
    )
    quarantine = _start(
        schedule.rejected_changes(feed, occurrence).writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir}/status_change_quarantine"),
        "status_change_quarantine", out_dir, available_now, interval,
    )
    return [merge, quarantine]


def status_changes_view(spark: SparkSession, occurrence: DataFrame, out_dir: str) -> DataFrame:
    """The occurrence table as it stands: upserted rows in place of the stored ones of the same id."""
    stored = occurrence.select(*TASK_OCCURRENCE.column_names)
    changed = read_latest(spark, f"{out_dir}/task_occurrence", stored.schema, ["id"])
    return stored.join(changed.select("id"), "id", "left_anti").unionByName(changed)


# ---------------------------------------------------------------------------
# Latest encounter per patient

LATEST_ENCOUNTER_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("encounter_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])


def start_latest_encounter(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                           files_per_batch: int = 1, interval: str = "1 minute") -> StreamingQuery:
    """Keep each patient's latest encounter current (an undated one ranks first, ties by smallest id).

    ``min`` of an ordering struct is order-independent, so entries arriving
    long after their encounter still win when they should.
    """
    enc = _source(spark, source_dir, ENCOUNTER.schema, files_per_batch)
    key = F.struct(
        F.col("encounter_date").isNotNull().alias("dated"),
        neg_epoch_micros("encounter_date").alias("neg_time"),
        F.col("id").alias("id"),
        F.col("encounter_date").alias("encounter_date"),
        F.col("status").alias("status"),
    )
    latest = enc.groupBy("patient_id").agg(F.min(key).alias("_best")).select(
        "patient_id", "_best.encounter_date", "_best.status"
    )
    return _start(
        latest.writeStream.outputMode("update").foreachBatch(_upsert_sink(f"{out_dir}/latest_encounter")),
        "latest_encounter", out_dir, available_now, interval,
    )


def latest_encounter_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/latest_encounter", LATEST_ENCOUNTER_SCHEMA, ["patient_id"]).orderBy(
        "patient_id"
    )


# ---------------------------------------------------------------------------
# Observation ingestion without resent copies


def start_observation_dedup(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                            files_per_batch: int = 1, interval: str = "1 minute") -> StreamingQuery:
    """Append each distinct observation row once to ``out_dir/observation``.

    Resent rows are exact copies, so deduplication is over all columns; the
    seen rows are kept in the state store (copies may come days later), and
    the file sink commits each micro-batch exactly once.
    """
    obs = _source(spark, source_dir, OBSERVATION.schema, files_per_batch)
    return _start(
        obs.dropDuplicates().writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir}/observation"),
        "observation_dedup", out_dir, available_now, interval,
    )


def observation_dedup_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(OBSERVATION.schema).parquet(f"{out_dir}/observation")


# ---------------------------------------------------------------------------
# Encounter quarantine

_DECIDED_SCHEMA = T.StructType([*ENCOUNTER.loose_schema.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])
_ENCOUNTER_TABLE_SCHEMA = T.StructType([*ENCOUNTER.loose_schema.fields, T.StructField("withdrawn", T.BooleanType())])


def start_encounter_quarantine(spark: SparkSession, source_dir: str, patient: DataFrame,
                               practitioner: DataFrame, out_dir: str, available_now: bool = True,
                               files_per_batch: int = 1, interval: str = "1 minute") -> StreamingQuery:
    """Validate encounters as they arrive against fixed patient and practitioner tables.

    Rows that pass every rule go to the table ``out_dir/encounter``, the others with their reasons to
    ``out_dir/encounter_quarantine``. A row whose id arrives again later, however much later,
    moves from the first table to the second with all others of that id: it is looked up by
    the ids of the micro-batch, decided again, and marked as withdrawn where it was accepted.
    """
    enc = _source(spark, source_dir, ENCOUNTER.schema, files_per_batch)

    def decide(batch: DataFrame, batch_id: int) -> None:
        earlier = _decided_encounters(spark, out_dir, batch_id).join(batch.select("id").distinct(), "id", "left_semi")
        decided = integrity.encounter_reasons(
            batch.unionByName(earlier.select(*batch.columns)), patient, practitioner).persist()
        repeated = decided.where(F.array_contains("reasons", "id_repeated")).select("id").distinct()
        accepted = decided.where("size(reasons) = 0").drop("reasons").withColumn("withdrawn", F.lit(False))
        append_batch(
            accepted.unionByName(repeated.withColumn("withdrawn", F.lit(True)), allowMissingColumns=True),
            f"{out_dir}/encounter", batch_id)
        append_batch(decided.where("size(reasons) > 0"), f"{out_dir}/encounter_quarantine", batch_id)
        decided.unpersist()

    return _start(enc.writeStream.foreachBatch(decide), "encounter_quarantine", out_dir, available_now, interval)


def accepted_encounters_view(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The encounter table fed by the stream, as it was ``before`` a micro-batch or as it is."""
    rows = read_latest(spark, f"{out_dir}/encounter", _ENCOUNTER_TABLE_SCHEMA, ["id"], before)
    return rows.where("NOT withdrawn").drop("withdrawn")


def quarantined_encounters_view(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The rejected encounters with their reasons."""
    return read_latest(spark, f"{out_dir}/encounter_quarantine", _DECIDED_SCHEMA, ["id"], before)


def _decided_encounters(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    none = F.array().cast("array<string>")
    return accepted_encounters_view(spark, out_dir, before).withColumn("reasons", none).unionByName(
        quarantined_encounters_view(spark, out_dir, before))


def encounter_quarantine_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per received encounter row: id, accepted and the sorted reasons."""
    return _decided_encounters(spark, out_dir).select("id", (F.size("reasons") == 0).alias("accepted"), "reasons")


# ---------------------------------------------------------------------------
# Cohorts kept current

MONTH_COUNT_SCHEMA = T.StructType([T.StructField("yearmonth", T.StringType()), T.StructField("patients", T.LongType())])
VISITS_SCHEMA = T.StructType([T.StructField("patient_id", T.StringType()), *[
    T.StructField(c, T.TimestampNTZType()) for c in ("first", "second", "was_first", "was_second")]])


def _changed_visits(visits: DataFrame, known: DataFrame) -> DataFrame:
    """Patients whose two earliest distinct times ``visits`` change, with the ``known`` ones they replace.

    ``known`` may hold all that was ever stored: both times only get earlier, so the earliest stored ones are the
    current ones. Both inputs meet in one grouping, in which a NULL patient is one like any other.
    """
    missing = F.lit(None).cast("timestamp_ntz")
    both = visits.select("patient_id", "first", "second", missing.alias("was_first"), missing.alias("was_second"))
    both = both.unionByName(known.select(
        "patient_id", missing.alias("first"), missing.alias("second"),
        F.col("first").alias("was_first"), F.col("second").alias("was_second")))
    times = ("first", "second", "was_first", "was_second")
    earliest = F.array_sort(F.array_distinct(F.array_compact(F.array(*times))))
    return both.groupBy("patient_id").agg(*[F.min(c).alias(c) for c in times]).where("first IS NOT NULL").select(
        "patient_id", F.get(earliest, F.lit(0)).alias("first"), F.get(earliest, F.lit(1)).alias("second"),
        "was_first", "was_second").where("NOT (first <=> was_first AND second <=> was_second)")


def _start_month_counts(spark: SparkSession, source_dir: str, out_dir: str, name: str,
                        counted: Callable[[DataFrame], DataFrame], available_now: bool, files_per_batch: int,
                        interval: str) -> StreamingQuery:
    """Keep patients per month current in the upsert table ``out_dir/<name>``.

    ``counted`` maps patients with their ``first`` and ``second`` visit to those that count, with a ``yearmonth``.
    The upsert table ``out_dir/<name>_visits`` holds two times a patient. When they change, the patient leaves the
    month of the old times and joins that of the new ones; the differences per month are added to the month rows.
    """
    enc = _source(spark, source_dir, ENCOUNTER.schema, files_per_batch)
    table_dir, visits_dir = f"{out_dir}/{name}", f"{out_dir}/{name}_visits"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        known = read_history(spark, visits_dir, VISITS_SCHEMA, batch_id)
        append_batch(_changed_visits(first_two_visits(batch), known), visits_dir, batch_id)
        changes = read_append_table(spark, visits_dir, VISITS_SCHEMA, lambda number: number == batch_id)
        sides = [
            counted(changes.where(f"{first} IS NOT NULL").select(
                "patient_id", F.col(first).alias("first"), F.col(second).alias("second")))
            .select("yearmonth", F.lit(step).alias("step"))
            for first, second, step in (("first", "second", 1), ("was_first", "was_second", -1))]
        moved = sides[0].union(sides[1]).groupBy("yearmonth").agg(F.sum("step").alias("step")).where("step != 0")
        months = read_latest(spark, table_dir, MONTH_COUNT_SCHEMA, ["yearmonth"], batch_id)
        append_batch(moved.join(months, "yearmonth", "left").select(
            "yearmonth", (F.coalesce("patients", F.lit(0)) + F.col("step")).alias("patients")), table_dir, batch_id)

    return _start(enc.writeStream.foreachBatch(upsert), name, out_dir, available_now, interval)


def _month_counts(spark: SparkSession, out_dir: str, name: str, column: str) -> DataFrame:
    months = read_latest(spark, f"{out_dir}/{name}", MONTH_COUNT_SCHEMA, ["yearmonth"]).where("patients > 0")
    return months.select("yearmonth", F.col("patients").alias(column)).orderBy("yearmonth")


def start_new_patient_cohorts(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                              files_per_batch: int = 1, interval: str = "1 minute") -> StreamingQuery:
    """Keep the number of patients whose first dated encounter falls in each month current.

    A late encounter earlier than a patient's known first moves the patient to the earlier month.
    """
    return _start_month_counts(
        spark, source_dir, out_dir, "new_patients", lambda visits: visits.withColumn("yearmonth", yearmonth("first")),
        available_now, files_per_batch, interval)


def new_patient_cohorts_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return _month_counts(spark, out_dir, "new_patients", "new_patients")


def start_cohort_retention(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                           files_per_batch: int = 1, interval: str = "1 minute", months: int = 6) -> StreamingQuery:
    """Keep the number of patients per first month who came back within ``months`` months current.

    Retention depends only on a patient's two earliest distinct times. Late entries can change both.
    """
    return _start_month_counts(
        spark, source_dir, out_dir, "retained_patients", lambda visits: with_retention(visits, months).where("retained"),
        available_now, files_per_batch, interval)


def cohort_retention_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return _month_counts(spark, out_dir, "retained_patients", "retained_patients")


# ---------------------------------------------------------------------------
# Occurrence rows: completion stamps and materialization


def start_completion_stamps(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                            files_per_batch: int = 1, interval: str = "1 minute") -> StreamingQuery:
    """Stamp Completed occurrences as rows stream into ``out_dir/task_occurrence``.

    A stateless projection; the file sink commits each micro-batch once.
    """
    occ = _source(spark, source_dir, TASK_OCCURRENCE.schema, files_per_batch)
    return _start(
        schedule.stamp_completion(occ).writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir}/task_occurrence"),
        "completion_stamps", out_dir, available_now, interval,
    )


def completion_stamps_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(TASK_OCCURRENCE.schema).parquet(f"{out_dir}/task_occurrence")


MEDICATION_COUNT_SCHEMA = T.StructType([
    T.StructField("medication_name", T.StringType()), T.StructField("count", T.LongType())
])


def start_medication_counts(spark: SparkSession, source_dir: str, out_dir: str, available_now: bool = True,
                            files_per_batch: int = 1, interval: str = "1 minute") -> StreamingQuery:
    """Running request counts per exact medication name, upserted as they change."""
    req = _source(spark, source_dir, MEDICATION_REQUEST.schema, files_per_batch)
    counts = req.groupBy("medication_name").agg(F.count(F.lit(1)).alias("count"))
    return _start(
        counts.writeStream.outputMode("update").foreachBatch(_upsert_sink(f"{out_dir}/medication_counts")),
        "medication_counts", out_dir, available_now, interval,
    )


def medication_counts_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/medication_counts", MEDICATION_COUNT_SCHEMA, ["medication_name"])


def start_materialize_occurrences(spark: SparkSession, source_dir: str, occurrence_dir: str, out_dir: str,
                                  available_now: bool = True, files_per_batch: int = 1,
                                  interval: str = "1 minute") -> StreamingQuery:
    """Append the occurrences of each arriving task to the append table at ``occurrence_dir``.

    Micro-batch ``n`` writes batch ``n + 1`` (batch 0 holds the stored
    occurrences). Its rows are computed against every other published batch,
    so a replay of the micro-batch recomputes the same rows and ids and
    replaces its own batch: no occurrence is stored twice.
    """
    tasks = _source(spark, source_dir, TASK.schema, files_per_batch)

    def materialize(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        stored = read_append_table(spark, occurrence_dir, TASK_OCCURRENCE.schema, lambda other: other != number)
        of_batch = stored.join(batch.select(F.col("id").alias("task_id")), "task_id", "left_semi")
        missing = schedule.missing_occurrences(batch, of_batch)
        first_id = stored.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
        append_batch(schedule.new_occurrence_rows(missing, first_id), occurrence_dir, number)

    return _start(tasks.writeStream.foreachBatch(materialize), "materialize_occurrences", out_dir,
                  available_now, interval)


def materialized_since(spark: SparkSession, occurrence_dir: str) -> DataFrame:
    """Occurrences appended by the stream (every batch after the stored one)."""
    return read_append_table(spark, occurrence_dir, TASK_OCCURRENCE.schema, lambda batch: batch > 0)


# ---------------------------------------------------------------------------
# Compaction of the keyed result tables

# The keyed upsert tables the jobs above write under their ``out_dir``: folder, schema and key.
UPSERT_TABLES = {
    "task_occurrence": (TASK_OCCURRENCE.schema, ["id"]),
    "latest_encounter": (LATEST_ENCOUNTER_SCHEMA, ["patient_id"]),
    "encounter": (_ENCOUNTER_TABLE_SCHEMA, ["id"]),
    "encounter_quarantine": (_DECIDED_SCHEMA, ["id"]),
    "new_patients": (MONTH_COUNT_SCHEMA, ["yearmonth"]),
    "new_patients_visits": (VISITS_SCHEMA, ["patient_id"]),
    "retained_patients": (MONTH_COUNT_SCHEMA, ["yearmonth"]),
    "retained_patients_visits": (VISITS_SCHEMA, ["patient_id"]),
    "medication_counts": (MEDICATION_COUNT_SCHEMA, ["medication_name"]),
}


def compact_results(spark: SparkSession, out_dir: str) -> dict[str, int]:
    """Compact every keyed result table under ``out_dir``; returns the batch each now covers.

    Meant to run now and then beside the streams (it is safe while they
    write), so that reading a view merges one snapshot and the recent batches
    instead of every micro-batch since the start.
    """
    done = {}
    for name, (schema, key) in UPSERT_TABLES.items():
        upto = compact(spark, f"{out_dir.rstrip('/')}/{name}", schema, key)
        if upto is not None:
            done[name] = upto
    return done
