"""Log repair and input drift against their check SQL."""

from __future__ import annotations

import pytest

from churnlake.operators.features import employee_frame
from churnlake.plans import log_upkeep
from churnlake.sources.tables import load_departments, load_employees
from conftest import duck, normalise


@pytest.mark.parametrize("name", ["repair_prediction_log", "scoring_input_drift"])
def test_job_matches_check_sql(spark, checked_dir, name):
    got = getattr(log_upkeep, name)(spark, checked_dir)
    expected = duck(checked_dir).execute(getattr(log_upkeep, name.upper() + "_SQL"))
    assert got.columns == [d[0] for d in expected.description]
    assert normalise(got.collect()) == normalise(expected.fetchall())


def test_inputs_equal_to_the_base_do_not_drift(spark, sf0001):
    base = employee_frame(load_employees(spark, sf0001), load_departments(spark, sf0001))
    same = base.selectExpr("*", "timestamp_ntz '2024-05-06 07:08:09' as created_at")
    rows = log_upkeep.input_drift(base, same).collect()
    assert len(rows) == 9
    assert all(abs(r.psi) < 1e-9 for r in rows)
