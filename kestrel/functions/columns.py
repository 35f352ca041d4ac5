"""Scalar Column helpers that stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: ColumnOrName, den: ColumnOrName, on_zero: float | None = None) -> Column:
    """Real division that gives ``on_zero`` (NULL by default) for a zero
    denominator instead of raising under ANSI mode; NULL inputs give NULL."""
    q = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    if on_zero is None:
        return q
    return F.when(col(den) == 0, F.lit(float(on_zero))).otherwise(q)


def int_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Truncating integer division, NULL on a zero denominator."""
    return F.when(col(den) != 0, F.call_function("div", col(num).cast("long"), col(den).cast("long")))


def round_half_even(c: ColumnOrName, digits: int) -> Column:
    """Round half to even on the computed double, as pandas and NumPy do:
    scale, round to the nearest even integer, unscale.  (``bround`` rounds
    the shortest decimal string instead, so 1.275 would become 1.28 although
    the double is below 1.275.)"""
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def bucketize(
    c: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    right_closed: Sequence[bool] | None = None,
) -> Column:
    """Label ``c`` by ordered cut points: ``labels[i]`` for values up to
    ``edges[i]`` (inclusive when ``right_closed[i]``), the last label above.
    NULL stays NULL."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    closed = list(right_closed) if right_closed is not None else [True] * len(edges)
    x = col(c)
    expr = None
    for edge, label, inclusive in zip(edges, labels, closed):
        cond = x <= edge if inclusive else x < edge
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(labels[-1]))


def clamp(c: ColumnOrName, lo: ColumnOrName, hi: ColumnOrName) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (``least``/``greatest`` skip NULLs)."""
    x = col(c)
    return F.when(x.isNull(), x).otherwise(F.least(F.greatest(x, col(lo)), col(hi)))


def map_values(c: ColumnOrName, mapping: Mapping, value_type: str | None = None) -> Column:
    """Look ``c`` up in a literal map; unmapped values and NULL give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    out = F.try_element_at(lookup, col(c))
    return out.cast(value_type) if value_type else out


def is_finite(c: ColumnOrName) -> Column:
    x = col(c).cast("double")
    return ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: ColumnOrName) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: ColumnOrName) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts: ColumnOrName) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(col(ts)) / _MICROS_PER_HOUR) * F.lit(_MICROS_PER_HOUR)
    )


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, whatever the session time zone."""
    import datetime as _dt

    t = _dt.datetime.fromisoformat(text)
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    micros = int(t.timestamp()) * 1_000_000 + t.microsecond
    return F.timestamp_micros(F.lit(micros))
