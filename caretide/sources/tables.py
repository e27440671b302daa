"""Reading and writing the model tables as Parquet.

Tables are read from a root folder holding one ``<name>.parquet`` per table.
Writes never touch their inputs: every job writes a new snapshot under a
fresh folder in the shared work area (see :func:`work_dir`), so a reader of
the previous version is never disturbed and a stopped job leaves nothing
half-visible.

Appends go to an *append table*. Every write of a batch goes to a folder of its
own, and a one-row file in the table's ``published`` folder then names it.
Readers open only what is named there, so whatever a stopped job leaves stays
unseen, and writing a batch again replaces it in one step.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from caretide.model import SPECS, STATUS_CHANGE_SCHEMA

WORK_DIR_CONF = "caretide.work.dir"
PUBLISHED_SCHEMA = "batch long, turn long, folder string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def declared_schema(name: str) -> T.StructType:
    if name == "status_change":
        return STATUS_CHANGE_SCHEMA
    return SPECS[name].schema


def read_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table from ``root``.

    With ``declared`` the file is read with the model's schema, which carries
    the column comments and checks the stored types against the declared ones.
    """
    reader = spark.read
    if declared and (name in SPECS or name == "status_change"):
        reader = reader.schema(declared_schema(name))
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and output data.

    It is ``caretide.work.dir`` when set, else the checkpoint folder the
    session names. Only in local mode, with neither set, does it fall back to
    a fresh local temporary folder, which is then recorded as the session's
    checkpoint folder.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
            spark.sparkContext.setCheckpointDir(f"{configured.rstrip('/')}/checkpoints")
        return configured.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir or caretide.work.dir to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="caretide-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/caretide/{job}/{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path and return a DataFrame reading it back.

    Reading back cuts the lineage, so later steps and retries start from the
    written files rather than recomputing the whole plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(frames: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> dict[str, str]:
    """Write each DataFrame to ``out_dir/<name>``, up to ``parallel`` at a time.

    The writes are independent Spark jobs submitted from a few threads, so
    small tables do not leave the cluster's task slots idle while one of them
    finishes. Returns the path of each table.
    """
    def write(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(write, frames.items()))


def raise_unless_missing(error: AnalysisException) -> None:
    """Let only a path that does not exist pass for an empty table."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def new_folder(batch: int) -> str:
    """A fresh place, relative to its table, for one write of ``batch``."""
    return f"batch={batch}/{uuid.uuid4().hex}"


def published(spark: SparkSession, table_dir: str) -> dict[int, tuple[int, str]]:
    """For each published batch of a table, how many times it was written and the folder of the last time."""
    try:
        rows = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{table_dir.rstrip('/')}/published").collect()
    except AnalysisException as error:
        raise_unless_missing(error)
        return {}
    return {r["batch"]: (r["turn"], r["folder"]) for r in sorted(rows)}


def publish(spark: SparkSession, table_dir: str, batch: int, folder: str) -> None:
    """Let readers find ``folder`` as ``batch``, in place of an earlier write of it.

    One table has one writer at a time. The single file appears by one rename.
    """
    turn = published(spark, table_dir).get(batch, (0, ""))[0] + 1
    spark.range(0, 1, 1, 1).select(
        F.lit(batch).cast("long").alias("batch"), F.lit(turn).cast("long").alias("turn"), F.lit(folder).alias("folder"),
    ).write.mode("append").parquet(f"{table_dir.rstrip('/')}/published")


def append_batch(df: DataFrame, table_dir: str, batch: int) -> None:
    """Write ``df`` as batch ``batch`` of an append table; a batch written again is replaced."""
    folder = new_folder(batch)
    df.write.mode("errorifexists").parquet(f"{table_dir.rstrip('/')}/{folder}")
    publish(df.sparkSession, table_dir, batch, folder)


def read_numbered(spark: SparkSession, table_dir: str, schema: T.StructType,
                  wanted: Callable[[int], bool] = lambda batch: True) -> DataFrame:
    """The rows of the published batches that are ``wanted``, with the number of their ``batch``."""
    root = table_dir.rstrip("/")
    numbered = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    folders = [f"{root}/{folder}" for batch, (_, folder) in published(spark, root).items() if wanted(batch)]
    if not folders:
        return spark.createDataFrame([], numbered)
    return spark.read.schema(numbered).option("basePath", root).parquet(*folders)


def read_append_table(spark: SparkSession, table_dir: str, schema: T.StructType,
                      wanted: Callable[[int], bool] = lambda batch: True) -> DataFrame:
    """The rows of the published batches of an append table, empty when there are none."""
    return read_numbered(spark, table_dir, schema, wanted).select(*schema.fieldNames())
