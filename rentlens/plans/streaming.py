"""Streaming plans: the arrears tables maintained from the ledger as a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rentlens.session import work_root
from rentlens.sources.tables import table_path
from rentlens.streaming import ledger_stream as ops


def _run(spark: SparkSession, base_dir: str, state_dir: str | None) -> ops.LedgerStateStore:
    root = state_dir or f"{work_root(spark)}/rentlens-stream/{uuid.uuid4().hex}"
    return ops.run_to_end(spark, table_path(base_dir, "rent_ledger"), root)


def ledger_stream_status(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Monthly arrears status kept current from the streamed ledger.

    Calls with the same ``state_dir`` continue where the last one stopped and read
    only ledger files that have arrived since; without one, a call starts afresh.
    """
    return _run(spark, base_dir, state_dir).latest("status")


def stream_arrears_summary(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-tenancy arrears summary kept current from the streamed ledger.

    ``state_dir`` works as for :func:`ledger_stream_status`.
    """
    return _run(spark, base_dir, state_dir).latest("summary")
