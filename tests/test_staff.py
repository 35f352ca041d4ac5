import pytest

from kestrel.plans import staff as P
from tests.oracle import assert_same, duck

CASES = [
    (P.join_inner, P.JOIN_INNER_SQL, ["emp_id"]),
    (P.join_left, P.JOIN_LEFT_SQL, ["emp_id"]),
    (P.join_right, P.JOIN_RIGHT_SQL, ["dept_id"]),
    (P.join_anti, P.JOIN_ANTI_SQL, ["side", "id"]),
    (P.above_global_mean, P.ABOVE_GLOBAL_MEAN_SQL, ["emp_id"]),
    (P.above_group_mean, P.ABOVE_GROUP_MEAN_SQL, ["emp_id"]),
    (P.above_named_row, P.ABOVE_NAMED_ROW_SQL, ["emp_id"]),
    (P.nested_aggregate, P.NESTED_AGGREGATE_SQL, None),
    (P.arg_extreme, P.ARG_EXTREME_SQL, ["dept_id"]),
    (P.share_of_total, P.SHARE_OF_TOTAL_SQL, ["dept_id"]),
    (P.second_largest, P.SECOND_LARGEST_SQL, ["dept_id"]),
    (P.staff_department_report, P.STAFF_DEPARTMENT_REPORT_SQL, ["dept_id"]),
    (P.table_add_update, P.TABLE_ADD_UPDATE_SQL, ["emp_id"]),
    (P.key_audit, P.KEY_AUDIT_SQL, ["kind", "table", "key_value"]),
    (P.map_encode, P.MAP_ENCODE_SQL, ["emp_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, keys):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql), keys)


def test_share_sums_to_100(spark, sf001):
    total = sum(r.pct for r in P.share_of_total(spark, sf001).collect())
    assert abs(total - 100.0) < 1e-9


def test_second_largest_needs_two_distinct(spark):
    from kestrel.operators.relational import second_largest

    df = spark.createDataFrame(
        [(1, 10, 5.0), (2, 10, 5.0), (3, 20, 7.0), (4, 20, 3.0), (5, 30, None)],
        "emp_id long, dept_id int, salary double",
    )
    got = {r.dept_id: r.second_salary for r in second_largest(df).collect()}
    assert got == {10: None, 20: 3.0, 30: None}
