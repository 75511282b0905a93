"""Keyed folds and statistics expressed as Spark aggregates.

All of these run as hash or sort aggregations with a partial (map-side) step, so a key
holding a large share of the rows is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(c: str | Column) -> Column:
    """The value when it is neither null nor NaN, else null (so aggregates skip it)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def arg_max_by_key(df: DataFrame, key: str, value: str, ident: str) -> DataFrame:
    """Per non-null key, the row with the largest ``value``; ties go to the larger ``ident``.

    ``max(struct(value, ident))`` folds the argmax in one aggregation; null and NaN
    values do not compete, and keys with no usable value are absent.
    """
    best = (
        df.where(F.col(key).isNotNull() & usable(value).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(F.col(value).alias("v"), F.col(ident).alias("i"))).alias("_best"))
    )
    return best.select(key, F.col("_best.i").alias(ident), F.col("_best.v").alias(value))


def bag_counts(df: DataFrame, key: str, side: Column, left_name: str, right_name: str) -> DataFrame:
    """Per non-null key, how many rows fall on the left (``side`` true) and right (false).

    Bag algebra follows from the counts: the intersection keeps min(m, n) copies and the
    difference max(m - n, 0), the rules of INTERSECT ALL and EXCEPT ALL.
    """
    return (
        df.where(F.col(key).isNotNull() & side.isNotNull())
        .groupBy(key)
        .agg(F.count_if(side).alias(left_name), F.count_if(~side).alias(right_name))
    )


def guarded_correlation(x: str | Column, y: str | Column) -> tuple[Column, Column, Column, Column]:
    """(n, corr, covar_samp, covar_pop) over the rows where both ``x`` and ``y`` are present.

    Pearson correlation is covar_pop / (stddev_pop(x) * stddev_pop(y)); it is null when
    fewer than two pairs or either side is constant, instead of an ANSI division error.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xp, yp = F.when(both, xc), F.when(both, yc)
    n = F.count(F.when(both, F.lit(1)))
    cov_pop = F.covar_pop(xp, yp)
    denom = F.sqrt(F.var_pop(xp) * F.var_pop(yp))
    corr = F.when((n >= 2) & (denom > 0), cov_pop / denom)
    cov_samp = F.when(n >= 2, F.covar_samp(xp, yp))
    return n, corr, cov_samp, F.when(n >= 1, cov_pop)


def column_summary(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """One typed row per column: n, mean, sample stddev, min, approximate quartiles, max.

    Null and NaN are skipped. Quartiles use ``percentile_approx`` (a mergeable sketch,
    rank error at most n / accuracy), everything else is exact. One pass computes every
    column; the wide row is then laid out as one row per column.
    """
    aggs = []
    for c in columns:
        v = usable(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.get(F.col(f"{c}__q"), 0).alias("q25"),
                F.get(F.col(f"{c}__q"), 1).alias("q50"),
                F.get(F.col(f"{c}__q"), 2).alias("q75"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))
