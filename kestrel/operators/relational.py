"""Joins, subqueries and per-group extremes over an entity table and its code table.

Per-group answers (means, maxima, second values) are computed with hash
aggregates that combine map-side and are then joined back, rather than with
windows partitioned by the group: a window sends a whole group to one task,
which a group holding a third of the rows would turn into a straggler.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def inner_join_filtered(
    staff: DataFrame, departments: DataFrame, salary_floor: float = 50000.0
) -> DataFrame:
    """Employees whose department exists, paid at least ``salary_floor``."""
    return (
        staff.where(F.col("salary") >= salary_floor)
        .join(departments, on="dept_id", how="inner")
        .select("emp_id", "emp_name", "dept_name", "salary")
    )


def left_join_names(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee with the department name when it exists."""
    return staff.join(departments, on="dept_id", how="left").select(
        "emp_id", "emp_name", "dept_id", "dept_name"
    )


def department_averages(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount and mean salary for every department, staffed or not."""
    per = staff.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("headcount"), F.avg("salary").alias("avg_salary")
    )
    return departments.join(per, on="dept_id", how="left").select(
        "dept_id",
        "dept_name",
        F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"),
        "avg_salary",
    )


def unmatched_keys(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments without staff and staff whose department code is unknown."""
    empty = departments.join(staff.select("dept_id"), on="dept_id", how="left_anti").select(
        F.lit("department_without_staff").alias("side"), F.col("dept_id").cast("long").alias("id")
    )
    orphans = (
        staff.where(F.col("dept_id").isNotNull())
        .join(departments.select("dept_id"), on="dept_id", how="left_anti")
        .select(F.lit("staff_without_department").alias("side"), F.col("emp_id").alias("id"))
    )
    return empty.unionByName(orphans)


def above_global_mean(staff: DataFrame) -> DataFrame:
    """Employees paid above the mean salary, plus one row counting those at or below."""
    mean = staff.agg(F.avg("salary")).scalar()
    above = staff.where(F.col("salary") > mean).select(
        "emp_id", "salary", mean.alias("mean"), F.lit(None).cast("long").alias("at_or_below")
    )
    below = staff.agg(F.count_if(F.col("salary") <= mean).alias("at_or_below")).select(
        F.lit(None).cast("long").alias("emp_id"),
        F.lit(None).cast("double").alias("salary"),
        mean.alias("mean"),
        "at_or_below",
    )
    return above.unionByName(below)


def above_group_mean(staff: DataFrame, group: str = "dept_id", value: str = "salary") -> DataFrame:
    """Rows whose value exceeds the mean of their own (non-NULL) group."""
    means = staff.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.avg(value).alias("group_mean")
    )
    return (
        staff.join(means, on=group, how="inner")
        .where(F.col(value) > F.col("group_mean"))
        .select("emp_id", group, value, F.col("group_mean").alias("dept_mean"))
    )


def above_named_row(staff: DataFrame, ref_emp_id: int | None = None) -> DataFrame:
    """Employees paid more than one reference employee (default: smallest id)."""
    if ref_emp_id is None:
        ref_id = staff.agg(F.min("emp_id")).scalar()
    else:
        ref_id = F.lit(ref_emp_id)
    ref = staff.where(F.col("emp_id") == ref_id).agg(F.max("salary")).scalar()
    return staff.where(F.col("salary") > ref).select("emp_id", "salary", ref.alias("ref_salary"))


def max_group_mean(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """The highest department mean salary and its department (ties: smaller id)."""
    means = (
        staff.join(departments, on="dept_id", how="inner")
        .groupBy("dept_id", "dept_name")
        .agg(F.avg("salary").alias("m"))
        .where(F.col("m").isNotNull())
    )
    best = means.agg(
        F.min_by(F.struct("dept_name", "m"), F.struct(-F.col("m"), F.col("dept_id"))).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.dept_name").alias("dept_name"), F.col("b.m").alias("max_avg_salary")
    )


def best_paid(staff: DataFrame) -> DataFrame:
    """Per department the best-paid employee, ties to the smaller emp_id."""
    rows = staff.where(F.col("dept_id").isNotNull() & F.col("salary").isNotNull())
    top = rows.groupBy("dept_id").agg(
        F.min_by(
            F.struct("emp_id", "emp_name", "salary"),
            F.struct(-F.col("salary"), F.col("emp_id")),
        ).alias("t")
    )
    return top.select(
        "dept_id",
        F.col("t.emp_id").alias("emp_id"),
        F.col("t.emp_name").alias("emp_name"),
        F.col("t.salary").alias("max_salary"),
    )


def salary_share(staff: DataFrame) -> DataFrame:
    """Each department's share of the salary bill in percent (NULL dept is a group)."""
    per = staff.groupBy("dept_id").agg(
        F.coalesce(F.sum("salary"), F.lit(0.0)).alias("salary_total")
    )
    total = per.agg(F.sum("salary_total")).scalar()
    return per.select(
        "dept_id", "salary_total", (F.lit(100.0) * F.try_divide("salary_total", total)).alias("pct")
    )


def second_largest(staff: DataFrame, group: str = "dept_id", value: str = "salary") -> DataFrame:
    """Second-largest distinct value per group; NULL with fewer than two."""
    rows = staff.where(F.col(group).isNotNull())
    top = rows.groupBy(group).agg(F.max(value).alias("_top"))
    below = (
        rows.join(top, on=group, how="inner")
        .where(F.col(value) < F.col("_top"))
        .groupBy(group)
        .agg(F.max(value).alias("second"))
    )
    return top.join(below, on=group, how="left").select(
        group, F.col("second").alias(f"second_{value}")
    )


def department_report(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department: headcount, mean and max salary, newest joiner, gender
    counts (trimmed, upper-cased 'F'/'M') and a dense salary rank."""
    g = F.upper(F.trim(F.col("gender")))
    per = staff.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.avg("salary").alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.max("doj").alias("latest_doj"),
        F.count_if(g == "F").alias("female"),
        F.count_if(g == "M").alias("male"),
    )
    rep = departments.join(per, on="dept_id", how="left").select(
        "dept_id",
        "dept_name",
        F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"),
        "avg_salary",
        "max_salary",
        "latest_doj",
        F.coalesce("female", F.lit(0)).cast("long").alias("female"),
        F.coalesce("male", F.lit(0)).cast("long").alias("male"),
    )
    # one row per department: ranking the code table is dimension-sized
    w = Window.partitionBy(F.col("avg_salary").isNull()).orderBy(F.col("avg_salary").desc())
    return rep.select(
        "*", F.when(F.col("avg_salary").isNotNull(), F.dense_rank().over(w)).cast("int").alias("salary_rank")
    )


DEFAULT_BANDS = {
    "Engineering": "B3",
    "Research": "B3",
    "Sales": "B2",
    "Marketing": "B2",
    "Finance": "B1",
}


def add_band(
    staff: DataFrame, departments: DataFrame, bands: Mapping[str, str] = DEFAULT_BANDS
) -> DataFrame:
    """Add a ``band`` column from a department-name mapping; names not in the
    mapping, unknown departments and NULL dept_id give NULL (an update
    without an else branch)."""
    spark = staff.sparkSession
    mapping = spark.createDataFrame(list(bands.items()), "dept_name string, band string")
    dept_band = departments.join(mapping, on="dept_name", how="inner").select("dept_id", "band")
    return staff.join(dept_band, on="dept_id", how="left").select(*staff.columns, "band")


def key_violations(
    child: DataFrame,
    child_key: str,
    child_name: str,
    parent: DataFrame,
    parent_key: str,
    parent_name: str,
    fk: str,
) -> DataFrame:
    """Duplicate primary keys in both tables and orphan foreign keys in the child."""

    def dups(df: DataFrame, key: str, name: str) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(
                F.lit("duplicate_key").alias("kind"),
                F.lit(name).alias("table"),
                F.col(key).cast("long").alias("key_value"),
                "n",
            )
        )

    orphans = (
        child.where(F.col(fk).isNotNull())
        .join(parent.select(F.col(parent_key).alias(fk)), on=fk, how="left_anti")
        .groupBy(fk)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit("orphan").alias("kind"),
            F.lit(child_name).alias("table"),
            F.col(fk).cast("long").alias("key_value"),
            "n",
        )
    )
    return dups(child, child_key, child_name).unionByName(
        dups(parent, parent_key, parent_name)
    ).unionByName(orphans)


def encode_map(df: DataFrame, id_col: str, col: str, mapping: Mapping[str, int]) -> DataFrame:
    """Map exact values through a literal mapping; unmapped values give NULL."""
    from kestrel.functions.columns import map_values

    return df.select(id_col, col, map_values(col, mapping, "int").alias(f"{col}_code"))
