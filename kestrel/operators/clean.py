"""Cleaning: missing values, copies, imputation, type coercion, value
normalisation and interquartile fences.

Fitted values (means, modes, fences) come from one aggregate and are applied
as literals or scalar subqueries, so the rows are never shuffled to apply them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import clean_text, strip_whitespace
from kestrel.operators.ordered import exact_quantiles


def drop_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.na.drop(how="any", subset=list(cols) if cols else None)


def stands_for_missing(df: DataFrame, c: str, markers: Sequence[str] = ("", "?")) -> Column:
    """Whether a value only marks a missing one: text that is a marker once
    stripped of white space, or a NaN.  Never NULL; false for other types."""
    kind = df.schema[c].dataType.typeName()
    if kind == "string":
        return F.coalesce(strip_whitespace(F.col(c)).isin(*markers), F.lit(False))
    return F.coalesce(F.isnan(c), F.lit(False)) if kind in ("double", "float") else F.lit(False)


def markers_to_null(df: DataFrame, markers: Sequence[str] = ("", "?")) -> DataFrame:
    """The rows with NULL for every marker; all other values stay as they are."""
    return df.select(*[F.when(~stands_for_missing(df, c, markers), F.col(c)).alias(c) for c in df.columns])


def missing_values(df: DataFrame, markers: Sequence[str] = ("", "?")) -> DataFrame:
    """Per column the number of rows, of NULLs and of markers, and the share of
    both (NULL without rows), all from one aggregate."""
    counts = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls"), F.count_if(stands_for_missing(df, c, markers)).alias("markers"))
        for c in df.columns
    ]
    columns = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*counts).alias("columns")).select("rows", F.inline("columns"))
    share = F.try_divide((F.col("nulls") + F.col("markers")).cast("double"), F.col("rows").cast("double"))
    return columns.select("column_name", "rows", "nulls", "markers", share.alias("missing_share"))


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def fill_values(
    df: DataFrame, means: Sequence[str] = (), modes: Sequence[str] = (), medians: Sequence[str] = ()
) -> DataFrame:
    """One-row table of fill values: column means, modes (most frequent,
    ties to the smallest) and exact medians, over non-NULL values."""
    parts = []
    if means:
        parts.append(df.agg(*[F.avg(c).alias(c) for c in means]))
    for c in modes:
        counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counts.agg(F.min_by(c, F.struct(-F.col("_n"), F.col(c))).alias(c)))
    if medians:
        q = exact_quantiles(df, list(medians), [0.5])
        parts.append(
            q.agg(*[F.max(F.when(F.col("feature") == c, F.col("q_0"))).alias(c) for c in medians])
        )
    out = parts[0]
    for p in parts[1:]:
        out = _zip_one_row(out, p)
    return out


def _zip_one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    # both sides are single-row aggregates; attach b's values as scalar subqueries
    return a.select("*", *[b.select(c).scalar().alias(c) for c in b.columns])


def impute(df: DataFrame, fills: DataFrame) -> DataFrame:
    """Replace NULLs by the fitted fill values (a one-row table); a fill
    value that is itself NULL leaves the column unchanged."""
    filled = set(fills.columns)
    return df.select(
        *[
            F.coalesce(F.col(c), fills.select(c).scalar().cast(df.schema[c].dataType)).alias(c)
            if c in filled
            else F.col(c)
            for c in df.columns
        ]
    )


def impute_with(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs by fixed fill values (already fitted)."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(values[c]).cast(df.schema[c].dataType)).alias(c)
            if c in values and values[c] is not None
            else F.col(c)
            for c in df.columns
        ]
    )


def to_whole_number(c: str) -> Column:
    """The text as a 64-bit whole number when it is only decimal digits, else NULL."""
    return F.when(F.col(c).rlike("^[0-9]+$"), F.expr(f"try_cast(`{c}` AS BIGINT)"))


def coerce_numeric(df: DataFrame, c: str, errors: str = "coerce") -> DataFrame:
    """``errors='coerce'`` turns text that is not a whole number into NULL;
    ``errors='ignore'`` keeps the column as text if any value fails."""
    if errors == "coerce":
        return df.withColumn(c, to_whole_number(c))
    if errors != "ignore":
        raise ValueError("errors must be 'coerce' or 'ignore'")
    failed = df.agg(F.count_if(F.col(c).isNotNull() & to_whole_number(c).isNull())).first()[0]
    return df if failed else df.withColumn(c, to_whole_number(c))


def normalise_text(c: str, replacements: Mapping[str, str] | None = None) -> Column:
    """Strip surrounding white space, lower-case, then map whole values."""
    v = clean_text(F.col(c))
    if replacements:
        expr = None
        for src, dst in replacements.items():
            expr = F.when(v == src, F.lit(dst)) if expr is None else expr.when(v == src, F.lit(dst))
        v = expr.otherwise(v)
    return v


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column the fences q1 - k*iqr and q3 + k*iqr over non-NULL values
    (linearly interpolated quartiles); one row per column."""
    q = exact_quantiles(df, list(cols), [0.25, 0.75])
    iqr = F.col("q_1") - F.col("q_0")
    return q.select(
        "feature",
        F.col("q_0").alias("q1"),
        F.col("q_1").alias("q3"),
        (F.col("q_0") - k * iqr).alias("lo"),
        (F.col("q_1") + k * iqr).alias("hi"),
    )


def iqr_outliers(df: DataFrame, col: str, keep: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside the fences, with the side."""
    f = iqr_fences(df, [col], k)
    lo = f.select("lo").scalar()
    hi = f.select("hi").scalar()
    side = F.when(F.col(col) < lo, "low").when(F.col(col) > hi, "high")
    return df.select(*keep, side.alias("side")).where(F.col("side").isNotNull())


def fences_dict(fences: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect the (small, one row per column) fence table to the driver."""
    return {r["feature"]: (r["lo"], r["hi"]) for r in fences.collect()}


def cap(df: DataFrame, fences: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Clamp each fenced column into [lo, hi]; NULL stays NULL."""
    out = []
    for c in df.columns:
        if c in fences:
            lo, hi = fences[c]
            x = F.col(c).cast("double")
            out.append(F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
