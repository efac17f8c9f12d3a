"""Helpers for the directory shared by all executors, used for checkpoints and default outputs."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wellcast.session import limit_codegen_method_size, session_setting


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="wellcast-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir or f"{get_shared_dir(spark)}/wellcast/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse as a reliable checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    with limit_codegen_method_size(rows.sparkSession):
        return rows.checkpoint()


def materialize_dealt(rows: DataFrame) -> DataFrame:
    """Materialize a shuffled DataFrame, preserving its partitioning and sort order.

    A checkpoint created under adaptive query execution loses both, which forces another shuffle.
    """
    with session_setting(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(rows)


def materialize_to_parquet(rows: DataFrame, job_name: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so that reads can prune columns and push down filters."""
    output_dir = resolve_output_dir(rows.sparkSession, None, job_name)
    with limit_codegen_method_size(rows.sparkSession):
        rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)
