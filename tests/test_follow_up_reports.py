"""Follow-up reports against their check SQL, plus late arrivals across blocks."""

from __future__ import annotations

import pytest

from churnlake.plans import follow_up_reports
from churnlake.sources.tables import read_table
from conftest import duck, normalise

SQL_JOBS = sorted(n[:-4].lower() for n in dir(follow_up_reports)
                  if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_check_sql(spark, checked_dir, name):
    got = getattr(follow_up_reports, name)(spark, checked_dir)
    expected = duck(checked_dir).execute(getattr(follow_up_reports, name.upper() + "_SQL"))
    assert got.columns == [d[0] for d in expected.description]
    assert normalise(got.collect()) == normalise(expected.fetchall())


def test_latency_does_not_depend_on_the_block_size(spark, sf0001):
    deliveries = read_table(spark, sf0001, "request_deliveries")
    small = follow_up_reports.request_latency(deliveries, per_block=7)
    assert normalise(small.collect()) == normalise(follow_up_reports.request_latency(deliveries).collect())
