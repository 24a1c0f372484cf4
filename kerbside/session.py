"""Session helpers: where jobs keep their tables and how they size broadcasts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Jobs write their tables, stream checkpoints and lineage cuts below it, so it
    must be visible to every executor (HDFS, object store or a shared mount).
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/kerbside/lineage")


def table_path(spark: SparkSession, layer: str, name: str) -> str:
    """Location of a table written by this library."""
    return f"{shared_dir(spark)}/kerbside/{layer}/{name}"


# Version of the streaming jobs' state layout and logic.  Files already processed
# are never read again, so a change to what a job computes must start from new
# state: raise this number with such a change.
STATE_VERSION = 9


def stream_state_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one streaming job over given inputs: output, state and checkpoints.

    The folder is keyed by the inputs and the state version, so a rerun over
    the same inputs resumes from its checkpoint and a run over other inputs (or
    with changed job logic) starts clean.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/kerbside/streams/v{STATE_VERSION}/{job}-{digest}"


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the frame is
    returned as is and the join falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def configure(builder: SparkSession.Builder, cpus: int | str = "*") -> SparkSession.Builder:
    """Settings the jobs are written for: AQE, UTC and no web UI."""
    return (
        builder.master(f"local[{cpus}]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.speculation", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
