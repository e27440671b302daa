"""Copies of the clinical tables for others: FHIR resources for health systems, de-identified rows for research."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretide.operators import deidentify, fhir
from caretide.sources.tables import read_tables, work_dir, write_tables

CLINICAL_TABLES = ("patient", "practitioner", "encounter", "observation", "medication_request")


def deidentify_clinical_tables(spark: SparkSession, root: str, secret: str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Write the five clinical tables without names, contacts or real keys, and the key to them apart.

    The copy lies in ``copy`` and the key in ``key`` under ``out_dir``; hand out only the copy. The same
    ``secret`` gives the same copy again. Without one a fresh secret is drawn and forgotten.

    Returns the key: one row per table and id, with the new id, the patient's new id and date shift.
    """
    secret = secret or secrets.token_hex(32)
    out_dir = out_dir or work_dir(spark, "deidentify_clinical_tables")
    tables = read_tables(spark, root, CLINICAL_TABLES)
    write_tables({n: deidentify.deidentified(t, n, secret) for n, t in tables.items()}, f"{out_dir}/copy")
    paths = write_tables({n: deidentify.key_of_copy(t, n, secret) for n, t in tables.items()}, f"{out_dir}/key")
    return spark.read.parquet(*paths.values())


def export_fhir_resources(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the clinical tables as FHIR R4 resources: newline-delimited JSON in gzip files, one folder per resource type.

    Returns the written resources as rows of resource_type, id and JSON text.
    """
    out_dir = out_dir or work_dir(spark, "export_fhir_resources")
    written = []
    for name, rows in read_tables(spark, root, CLINICAL_TABLES).items():
        resource_type, _ = fhir.RESOURCES[name]
        path = f"{out_dir}/{resource_type}"
        fhir.fhir_resources(rows, name).select("resource").write.mode("errorifexists").text(path, compression="gzip")
        written.append(spark.read.text(path).select(
            F.lit(resource_type).alias("resource_type"), F.get_json_object("value", "$.id").alias("id"),
            F.col("value").alias("resource")))
    return reduce(DataFrame.unionByName, written)
