"""Single-row statistics attached to every row as scalar subqueries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_row(stats: DataFrame) -> Column:
    """The one row of ``stats`` as a struct-valued scalar subquery.

    Spark runs the subquery once and substitutes its value, so a fitted
    statistic reaches every row without a join; fields are read with
    ``scalar_row(stats)["name"]``.
    """
    return stats.select(F.struct(*stats.columns)).scalar()
