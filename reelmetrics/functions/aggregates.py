"""Aggregates that Spark has no function for."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_avg(value: Column, weight: Column) -> Column:
    """sum(value * weight) / sum(weight); null without weight."""
    return F.try_divide(F.sum(value * weight), F.sum(weight).cast("double"))
