"""Fitted feature transforms.

``fit`` is one aggregate over the training rows and returns a small parameter
object; ``apply`` is a projection of literal expressions and never refits, so
later rows can never move the parameters.  Transforms chain into a
:class:`Pipeline` (each step fitted on the previous step's output) and save to
and load from a typed JSON artifact written with Spark.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ordered import exact_quantiles, running_totals

TINY = 1e-12


def _non_finite(c: Column) -> Column:
    x = c.cast("double")
    return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def _finite_or_error(name: str) -> Column:
    return F.when(_non_finite(F.col(name)), F.raise_error(F.lit(f"non-finite value in {name}"))).otherwise(F.col(name))


def check_finite(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail when any selected value is NaN or infinite."""
    if not columns:
        return
    bad = df.agg(*[F.count_if(_non_finite(F.col(c))).alias(c) for c in columns]).first()
    offenders = [c for c in columns if bad[c]]
    if offenders:
        raise ValueError(f"non-finite values in {offenders}")


@dataclass
class Transform:
    columns: list[str]
    params: dict = field(default_factory=dict)
    kind: str = ""

    def fit(self, df: DataFrame) -> Transform:
        raise NotImplementedError

    def exprs(self) -> dict[str, Column]:
        raise NotImplementedError

    def apply(self, df: DataFrame, prefix: str = "") -> DataFrame:
        if not self.params:
            raise ValueError(f"{self.kind} transform used before fit")
        ex = self.exprs()
        if prefix:
            return df.select("*", *[e.alias(prefix + c) for c, e in ex.items()])
        return df.select(*[ex[c].alias(c) if c in ex else F.col(c) for c in df.columns])


@dataclass
class StandardScaler(Transform):
    """(x - mean)/population std; a std below 1e-12 becomes 1."""

    kind: str = "standard"

    def fit(self, df: DataFrame) -> StandardScaler:
        r = df.agg(
            *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(self.columns)],
            *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(self.columns)],
        ).first()
        mu = [r[f"m_{i}"] for i in range(len(self.columns))]
        sd = [r[f"s_{i}"] for i in range(len(self.columns))]
        sd = [1.0 if (s is None or s < TINY) else s for s in sd]
        return StandardScaler(self.columns, {"mean": mu, "std": sd})

    def exprs(self) -> dict[str, Column]:
        return {
            c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            for c, m, s in zip(self.columns, self.params["mean"], self.params["std"])
        }


@dataclass
class RobustScaler(Transform):
    """(x - median)/(q_high - q_low) with exact interpolated quantiles; an
    interquartile range below 1e-12 becomes 1."""

    kind: str = "robust"
    q_low: float = 0.25
    q_high: float = 0.75

    def fit(self, df: DataFrame) -> RobustScaler:
        q = exact_quantiles(df, self.columns, [0.5, self.q_low, self.q_high]).collect()
        by = {r["feature"]: r for r in q}
        med, iqr = [], []
        for c in self.columns:
            r = by.get(c)
            m = r["q_0"] if r else None
            w = (r["q_2"] - r["q_1"]) if r else None
            med.append(m)
            iqr.append(1.0 if (w is None or w < TINY) else w)
        return RobustScaler(self.columns, {"median": med, "iqr": iqr}, q_low=self.q_low, q_high=self.q_high)

    def exprs(self) -> dict[str, Column]:
        return {
            c: (F.col(c).cast("double") - F.lit(m)) / F.lit(w)
            for c, m, w in zip(self.columns, self.params["median"], self.params["iqr"])
        }


@dataclass
class MinMaxScaler(Transform):
    """(x - min)/range, range below 1e-12 becomes 1; optionally clipped into
    [0, 1] with a per-row count of clipped cells."""

    kind: str = "minmax"
    clip: bool = False

    def fit(self, df: DataFrame) -> MinMaxScaler:
        r = df.agg(
            *[F.min(c).alias(f"lo_{i}") for i, c in enumerate(self.columns)],
            *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(self.columns)],
        ).first()
        lo = [None if r[f"lo_{i}"] is None else float(r[f"lo_{i}"]) for i in range(len(self.columns))]
        rng = []
        for i in range(len(self.columns)):
            hi = r[f"hi_{i}"]
            w = None if (hi is None or lo[i] is None) else float(hi) - lo[i]
            rng.append(1.0 if (w is None or w < TINY) else w)
        return MinMaxScaler(self.columns, {"min": lo, "range": rng}, clip=self.clip)

    def _raw(self) -> dict[str, Column]:
        return {
            c: (F.col(c).cast("double") - F.lit(m)) / F.lit(w)
            for c, m, w in zip(self.columns, self.params["min"], self.params["range"])
        }

    def exprs(self) -> dict[str, Column]:
        raw = self._raw()
        if not self.clip:
            return raw
        return {c: F.when(e.isNull(), e).otherwise(F.least(F.greatest(e, F.lit(0.0)), F.lit(1.0))) for c, e in raw.items()}

    def clipped_cells(self) -> Column:
        """Number of this row's values outside [0, 1] before clipping."""
        total = F.lit(0)
        for e in self._raw().values():
            total = total + F.coalesce(((e < 0) | (e > 1)).cast("int"), F.lit(0))
        return total.cast("int")


@dataclass
class Log1p(Transform):
    """log(1 + x + shift); any x + shift < 0 fails at fit and at apply."""

    kind: str = "log1p"
    shift: float = 0.0

    def fit(self, df: DataFrame) -> Log1p:
        bad = df.agg(*[F.count_if(F.col(c) + F.lit(self.shift) < 0).alias(c) for c in self.columns]).first()
        offenders = [c for c in self.columns if bad[c]]
        if offenders:
            raise ValueError(f"negative input to log1p in {offenders}")
        return Log1p(self.columns, {"shift": self.shift}, shift=self.shift)

    def exprs(self) -> dict[str, Column]:
        s = float(self.params["shift"])
        return {
            c: F.when(
                F.col(c) + F.lit(s) < 0, F.raise_error(F.lit(f"negative input to log1p in {c}"))
            ).otherwise(F.log1p(F.col(c).cast("double") + F.lit(s)))
            for c in self.columns
        }


STEP_TYPES: dict[str, type[Transform]] = {
    "standard": StandardScaler,
    "robust": RobustScaler,
    "minmax": MinMaxScaler,
    "log1p": Log1p,
}


@dataclass
class Pipeline:
    """Ordered steps; each is fitted on the previous step's output.

    NaN and infinite inputs are errors, when fitting and when applying."""

    steps: list[Transform]

    def fit(self, df: DataFrame) -> Pipeline:
        check_finite(df, self.inputs(df))
        fitted = []
        cur = df
        for step in self.steps:
            f = step.fit(cur)
            fitted.append(f)
            cur = f.apply(cur)
        return Pipeline(fitted)

    def inputs(self, df: DataFrame) -> list[str]:
        """Columns of ``df`` that any step reads."""
        return [c for c in df.columns if any(c in step.columns for step in self.steps)]

    def apply(self, df: DataFrame) -> DataFrame:
        df = df.withColumns({c: _finite_or_error(c) for c in self.inputs(df)})
        for step in self.steps:
            df = step.apply(df)
        return df


def _extra(step: Transform) -> dict:
    if isinstance(step, MinMaxScaler):
        return {"clip": step.clip}
    if isinstance(step, RobustScaler):
        return {"q_low": step.q_low, "q_high": step.q_high}
    if isinstance(step, Log1p):
        return {"shift": step.shift}
    return {}


def save_pipeline(spark: SparkSession, pipe: Pipeline, path: str) -> None:
    """Write the fitted steps as a typed JSON artifact (one row per step)."""
    rows = [
        (i, s.kind, list(s.columns), json.dumps(s.params), json.dumps(_extra(s)))
        for i, s in enumerate(pipe.steps)
    ]
    spark.createDataFrame(rows, "step int, type string, columns array<string>, params string, options string") \
        .coalesce(1).write.mode("overwrite").json(path)


def load_pipeline(spark: SparkSession, path: str) -> Pipeline:
    """Read a pipeline artifact; an unknown step type is an error."""
    rows = (
        spark.read.schema("step int, type string, columns array<string>, params string, options string")
        .json(path)
        .orderBy("step")
        .collect()
    )
    steps = []
    for r in rows:
        cls = STEP_TYPES.get(r["type"])
        if cls is None:
            raise ValueError(f"unknown transform type {r['type']!r}")
        steps.append(cls(list(r["columns"]), json.loads(r["params"]), **json.loads(r["options"] or "{}")))
    return Pipeline(steps)


def fit_levels(df: DataFrame, col: str) -> list:
    """Distinct non-NULL values sorted ascending (code-point order for text),
    for encodings with a column or row per level.  Codes for any number of
    levels come from :func:`level_codes`."""
    levels = df.where(F.col(col).isNotNull()).select(col).distinct()
    return [r[0] for r in levels.orderBy(col).collect()]


def level_codes(df: DataFrame, col: str) -> DataFrame:
    """Table (level, code): codes 0..k-1 of the distinct non-NULL values in ascending order."""
    levels = df.where(F.col(col).isNotNull()).select(F.col(col).alias("level")).distinct().withColumn("_one", F.lit(1))
    return running_totals(levels, [], [F.col("level")], ["_one"]).select("level", (F.col("_one_cum") - 1).cast("int").alias("code"))


def encode_levels(df: DataFrame, col: str, codes: DataFrame, name: str) -> DataFrame:
    """``df`` with the code of each value of ``col``; NULL stays NULL, and a
    value that ``codes`` lacks fails the job."""
    unseen = F.raise_error(F.concat(F.lit(f"unseen category in {col}: "), F.col(col).cast("string"))).cast("int")
    code = F.when(F.col(col).isNotNull() & F.col("code").isNull(), unseen).otherwise(F.col("code"))
    return df.join(codes, F.col(col) == F.col("level"), "left").withColumn(name, code).drop("level", "code")


def ordinal_codes(col: str, levels: Sequence, strict: bool = True) -> Column:
    """Code 0..k-1 by sorted level; NULL stays NULL; an unseen value fails
    the job when ``strict`` (never invents a code)."""
    pairs = []
    for i, v in enumerate(levels):
        pairs += [F.lit(v), F.lit(i)]
    code = F.try_element_at(F.create_map(*pairs), F.col(col)) if pairs else F.lit(None).cast("int")
    if not strict:
        return code.cast("int")
    return F.when(
        F.col(col).isNotNull() & code.isNull(),
        F.raise_error(F.concat(F.lit(f"unseen category in {col}: "), F.col(col).cast("string"))),
    ).otherwise(code).cast("int")


def one_hot_long(df: DataFrame, id_col: str, col: str, levels: Sequence, drop_first: bool = True) -> DataFrame:
    """Long-form indicators (id, level, indicator) for each kept level."""
    kept = list(levels)[1:] if drop_first else list(levels)
    arr = F.array(*[F.lit(v) for v in kept]) if kept else F.array().cast("array<string>")
    return df.select(id_col, col, F.explode(arr).alias("level")).select(
        id_col, "level", F.coalesce((F.col(col) == F.col("level")).cast("int"), F.lit(0)).alias("indicator")
    )


def one_hot_wide(df: DataFrame, col: str, levels: Sequence, drop_first: bool = True, prefix: str | None = None) -> DataFrame:
    """Integer indicator columns for each kept level."""
    kept = list(levels)[1:] if drop_first else list(levels)
    p = prefix if prefix is not None else f"{col}_"
    return df.select(
        "*", *[F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{p}{v}") for v in kept]
    )
