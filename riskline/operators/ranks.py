"""Running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.sources.sinks import stored

#: Row numbers within a range take the lower bits of the place that a sorted row gets.
_ROW_BITS = 33


def running_totals(rows: DataFrame, order: list[str | Column], weight: str | None = None,
                   before: str = "before") -> DataFrame:
    """``rows`` with ``before``: the sum of column ``weight`` over all rows that come earlier in ``order``.

    Without ``weight`` it is the number of earlier rows. The rows are sorted into ranges of about
    equal size and written once; only one total a range is broadcast, so no task holds more than its
    range. A frequent value of the order does no harm if ``order`` goes on with a key that splits it.
    """
    ordered = stored(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("_range", F.shiftright("_place", _ROW_BITS))
    if weight is None:
        total, inside = F.count("*"), F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    else:
        earlier = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
        total, inside = F.sum(weight), F.coalesce(F.sum(weight).over(earlier), F.lit(0))
    ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_range").agg(total.alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(ranges), F.lit(0)).alias("_offset"))
    return ordered.withColumn("_inside", inside).join(F.broadcast(offsets), "_range").withColumn(
        before, F.col("_offset") + F.col("_inside")).drop("_range", "_place", "_inside", "_offset")


def _between(fraction: float, rows: int) -> float:
    return fraction * (rows - 1)


def exact_quantiles(df: DataFrame, columns: dict[str, Column], fractions: list[float],
                    place: Callable[[float, int], float] = _between, rows: str | None = None) -> dict[str, list[float | None]]:
    """For each named column its quantiles at ``fractions``, interpolated between neighbouring values; nulls are left out.

    ``place`` gives the place of a quantile among so many sorted values, counted from 0. ``rows`` names a
    column that tells how often a row of ``df`` counts.

    All columns are counted by value in one scan, and the counts summed up in order of value. Only the
    values at the wanted ranks reach the driver. Quantiles of a column without values are None.
    """
    names = list(columns)
    if not names:
        return {}
    values = F.array(*[F.struct(F.lit(i).alias("column"), columns[c].cast("double").alias("value")) for i, c in enumerate(names)])
    count = F.lit(1) if rows is None else F.col(rows)
    counts = df.select(F.explode(values).alias("v"), count.alias("rows")).where("v.value IS NOT NULL").groupBy("v.column", "v.value").agg(
        F.sum("rows").alias("rows"))
    placed = running_totals(counts, ["column", "value"], "rows")
    sizes = {r["column"]: (r["first"], r["rows"]) for r in placed.groupBy("column").agg(
        F.min("before").alias("first"), F.sum("rows").alias("rows")).collect()}
    places = {i: [place(f, rows) for f in fractions] for i, (_, rows) in sizes.items()}
    wanted = sorted({first + min(int(p) + up, rows - 1) for i, (first, rows) in sizes.items() for p in places[i] for up in (0, 1)})
    if not wanted:
        return {c: [None] * len(fractions) for c in names}
    ranks = F.filter(F.lit(wanted), lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("rows")))
    found = {r["rank"]: r["value"] for r in placed.select("value", F.explode(ranks).alias("rank")).collect()}

    def at(column: int, where: float) -> float:
        first, rows = sizes[column]
        low, high = (found[first + min(int(where) + up, rows - 1)] for up in (0, 1))
        return low if low == high else low + (high - low) * (where - int(where))

    return {c: [at(i, p) for p in places[i]] if i in sizes else [None] * len(fractions) for i, c in enumerate(names)}
