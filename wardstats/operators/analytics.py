"""Generic analytic building blocks over DataFrames.

Column names are parameters; nothing here knows about hospitals. Two rules
shape the choices:

* aggregate before anything is windowed, joined or sorted, so that windows
  without a partition key only ever see one row per period;
* attach "latest row before a date" by aggregation (one date) or by a sorted
  union with a forward fill (one date per row), never by a range join that
  pairs every row with every candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], cutoff, inclusive: bool):
    """Per key, the row with the greatest ``order`` value before ``cutoff``.

    ``inclusive`` admits rows dated on the cutoff itself. The newest row is
    picked by a map-side combined ``max(struct(order, ...))``.
    """
    cut = F.lit(cutoff).cast("date") if not isinstance(cutoff, Column) else cutoff
    kept = df.filter(F.col(order) <= cut if inclusive else F.col(order) < cut)
    packed = F.max(F.struct(order, *values)).alias("_l")
    return kept.groupBy(*keys).agg(packed).select(*keys, f"_l.{order}", *[f"_l.{v}" for v in values])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` value (keys make it unique)."""
    packed = F.max(F.struct(order, *values)).alias("_l")
    return df.groupBy(*keys).agg(packed).select(*keys, f"_l.{order}", *[f"_l.{v}" for v in values])


def asof_attach(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    values: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Attach to each left row the right row of the same ``by`` with the greatest
    ``right_time`` at or before (``strict``: before) its ``left_time``.

    Both sides are unioned, sorted per ``by`` key and the right values are
    carried forward with ``last(..., ignorenulls)``. Each left row meets only
    its own key's rows, so no pairs are formed. Unmatched left rows get NULLs.
    ``right_time`` is returned as well as ``values``.
    """
    lcols = left.columns
    # At equal times the right row sorts first when equal times match
    # (side 0) and after the left row when they must not (side 2).
    right_side = 2 if strict else 0
    l_part = left.select(
        F.col(by).alias("_by"),
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.struct(*lcols).alias("_l"),
        F.lit(None).cast(right.select(F.struct(right_time, *values)).schema[0].dataType).alias("_r"),
    )
    r_part = right.select(
        F.col(by).alias("_by"),
        F.col(right_time).cast(left.schema[left_time].dataType).alias("_t"),
        F.lit(right_side).alias("_side"),
        F.lit(None).cast(left.select(F.struct(*lcols)).schema[0].dataType).alias("_l"),
        F.struct(right_time, *values).alias("_r"),
    )
    w = Window.partitionBy("_by").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = l_part.unionByName(r_part).withColumn("_m", F.last("_r", ignorenulls=True).over(w))
    return filled.filter(F.col("_side") == 1).select("_l.*", f"_m.{right_time}", *[f"_m.{v}" for v in values])


def period_over_period(df: DataFrame, order: str, value: str, partition: Sequence[str] = ()) -> DataFrame:
    """Add the previous row's value (``prev_<value>``) and period (``prev_<order>``).

    "Previous" is the previous row present: gaps are not filled. Without a
    partition the window sees every row in one task, so call this only on
    data already aggregated to one row per period.
    """
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    return df.withColumns({
        f"prev_{value}": F.lag(value).over(w),
        f"prev_{order}": F.lag(order).over(w),
    })


def sum_as_double(c: str) -> Column:
    """NULL-skipping sum in exact arithmetic, returned as a double."""
    return F.sum(c).cast("double")


def pooled_ratio(num: str, den: str) -> Column:
    """sum(num) / sum(den) as a double; NULL on a zero or NULL denominator.

    Both sums are exact before the cast, so the ratio does not depend on the
    order rows are added in.
    """
    return F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double"))


def padded_extent(df: DataFrame, specs: Sequence[tuple[str, float, float, str, str]]) -> DataFrame:
    """One row of padded ranges: for each (column, low pad, high pad, low name, high name)."""
    aggs = []
    for c, lo, hi, lo_name, hi_name in specs:
        aggs.append((F.min(c).cast("double") - F.lit(float(lo))).alias(lo_name))
        aggs.append((F.max(c).cast("double") + F.lit(float(hi))).alias(hi_name))
    return df.agg(*aggs)


def with_all_member(values: DataFrame, column: str, label: str) -> DataFrame:
    """Distinct ``column`` values plus one extra row holding ``label``."""
    spark = values.sparkSession
    extra = spark.createDataFrame([(label,)], f"{column} string")
    return values.select(F.col(column).cast("string").alias(column)).distinct().unionByName(extra)
