"""Session helpers: shared work folders and lineage cuts.

Jobs that write tables put them under the shared folder the cluster names in
``spark.checkpoint.dir`` unless the caller passes an explicit folder.  Every
run takes a fresh sub-folder, so a rerun never overwrites or deletes another
run's output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    This is ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session uses a folder inside its warehouse;
    on a cluster that is an error, since executors may not share the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that write tables or cut "
                "lineage need a folder shared by all executors"
            )
        root = f"{warehouse.rstrip('/')}/_kadry_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the session's shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` (under ``base`` when given)."""
    root = base.rstrip("/") if base else f"{checkpoint_root(spark)}/kadry-jobs"
    return f"{root}/{job}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this, Spark removes what a query shuffled as soon as the query ends.
    Otherwise shuffles stay on disk until the driver collects garbage, and those of
    a long job add up to several times its input."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the plan restarts from files, not from lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a new query, which takes the setting
