"""Which version of each record was the latest at any given day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.clean import utc_date


def version_spans(records: DataFrame, key: str, version: str) -> DataFrame:
    """Add the days on which a delivery was the latest of its record: after `since`, up to and including `until`.

    Days are those that start (UTC) with this delivery as the latest one; `until` is
    NULL for the latest of all.  Deliveries equal in key and version are copies, of
    which one is kept.
    """
    unique = records.dropDuplicates([key, version])  # copies are dropped before the shuffle
    following = F.lead(version).over(Window.partitionBy(key).orderBy(version))
    return unique.withColumn("since", utc_date(version)).withColumn("until", utc_date(following))


def as_of(spans: DataFrame, day: dt.date) -> DataFrame:
    """The latest version of every record before the start of a day (UTC)."""
    return spans.where((F.col("since") < F.lit(day)) & (F.col("until").isNull() | (F.col("until") >= F.lit(day))))
