"""Cutting a plan's lineage in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickstream.session import shared_dir


def written_out(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later steps
    neither compute it again nor depend on the executors that did."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
