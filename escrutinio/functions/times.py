"""Instants from dates written without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(local: Column) -> Column:
    """The instant at which UTC clocks show ``local`` (a timestamp without zone), in any session zone."""
    return F.make_timestamp(
        F.year(local),
        F.month(local),
        F.dayofmonth(local),
        F.hour(local),
        F.minute(local),
        F.date_part(F.lit("SECOND"), local),
        F.lit("UTC"),
    )
