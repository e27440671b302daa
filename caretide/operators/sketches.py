"""Estimated variants of the clinical aggregates, for request and encounter
tables too large to count exactly in one pass over a shuffle.

* Distinct patient counts use DataSketches HLL sketches (``hll_sketch_agg``):
  each task keeps one fixed-size binary sketch, sketches merge in the final
  aggregate, and no shuffle of patient ids is needed.
* Per-medication counts are heavy-hitter counts over a low-cardinality key.
  Map-side partial aggregation already keeps one counter per name per task,
  which is smaller than any sketch with a 1% error bound, so the counts come
  from that aggregate and are exact; the output is typed as an estimate so
  callers can swap in a sketch for high-cardinality keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretide.operators.clinical import medication_counts


def approx_top_medications(medication_request: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested medications with their estimated request counts."""
    return (
        medication_counts(medication_request)
        .select("medication_name", F.col("count").cast("double").alias("count_est"))
        .orderBy(F.desc("count_est"), "medication_name")
        .limit(k)
    )


def approx_avg_encounters_all(encounter: DataFrame, patient: DataFrame, lg_k: int = 14) -> DataFrame:
    """Encounter rows divided by an estimate of the distinct patient ids.

    Unrounded; NULL when the patient table is empty. The distinct estimate
    comes from a DataSketches HLL sketch with ``2**lg_k`` buckets (about 0.8%
    relative error at the default). Unlike ``approx_count_distinct``, whose
    registers are separate aggregation-buffer fields, the sketch is one
    binary buffer, so high precision does not inflate generated code.
    """
    encounters = encounter.agg(F.count(F.lit(1))).scalar()
    patients = patient.agg(
        F.count(F.lit(1)).alias("_rows"), F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("_est")
    )
    return patients.select(
        F.when(F.col("_rows") == 0, F.lit(None).cast("double"))
        .otherwise(encounters / F.greatest(F.col("_est"), F.lit(1)))
        .alias("avg_encounters_est")
    )
