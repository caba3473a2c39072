"""Evaluate a result once for several readers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once in the session's checkpoint folder and cut its lineage.

    For a result read by several later steps: without it, each step would
    evaluate the whole plan again. The stored copy survives the loss of an
    executor.
    """
    from duesledger.plans.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
