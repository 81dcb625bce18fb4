"""Spark session helpers.

The library never creates a session on its own; jobs call
:func:`build_session` and everything else takes the session as an argument.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every rentlens job relies on.  Adaptive execution re-plans joins at
# run time (broadcast when a side turns out small, split skewed partitions),
# and UTC keeps dates and timestamps free of local-time shifts.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "rentlens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder,
    which must be on storage every executor can reach.  Raises when unset so
    that nothing silently falls back to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage"
        )
    return value.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints, saved models and streaming state.

    On a cluster this is always ``spark.checkpoint.dir`` (shared storage).
    Only a local-mode session without that setting gets a fresh folder of its
    own, which is also registered as the context's checkpoint folder.
    """
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
    folder = tempfile.mkdtemp(prefix="rentlens-work-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df):
    """Compute ``df`` once and cut its lineage before it is read again.

    Used where a plan must look at a small intermediate on the driver (a
    vocabulary, quantile cut points) and then read it again: the result is
    checkpointed to the checkpoint folder, so the second read neither
    recomputes the upstream joins nor depends on cached blocks that a lost
    executor would take with it.
    """
    spark = df.sparkSession
    work_root(spark)
    return df.checkpoint(eager=True)
