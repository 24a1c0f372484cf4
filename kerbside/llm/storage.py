"""Intermediate results as tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from kerbside.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as compressed Parquet below the shared folder, and read from there.

    Like a checkpoint it cuts the lineage and outlives lost executors, in a
    fraction of the space.  The folder is new for each call.
    """
    path = f"{shared_dir(df.sparkSession)}/kerbside/stored/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
