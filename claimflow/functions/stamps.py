"""Audit stamps: the time a row was loaded or reconciled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamp(df: DataFrame, name: str, at: dt.datetime | None = None) -> DataFrame:
    """Add column ``name`` holding ``at`` (for a repeatable run) or the query's current time.

    Either way every row of one run carries the same value.
    """
    value = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn(name, value)
