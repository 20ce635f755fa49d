"""Streams equal their batch counterparts for any micro-batch size and
survive restarts without duplicates."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from churnlake.plans import log_reports
from churnlake.streaming import monitor
from conftest import normalise


def _split_table(src_dir, table, dest, parts):
    """Copy one table into ``parts`` files so a stream sees several batches."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    dest = os.path.join(dest, f"{table}.parquet")
    os.makedirs(dest)
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))
    return data.num_rows


def test_monitor_matches_kpis_and_survives_restart(spark, sf0001, tmp_path):
    src = str(tmp_path / "in")
    _split_table(sf0001, "prediction_logs", src, 4)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    monitor.start_monitor(spark, src, out, ck, available_now=True,
                          max_files_per_trigger=1).awaitTermination()
    monitor.start_monitor(spark, src, out, ck, available_now=True).awaitTermination()
    table = monitor.current_monitor(spark, out)
    totals = {r.prediction_source: r for r in
              table.groupBy("prediction_source").agg({"predictions": "sum"}).collect()}
    api = log_reports.api_summary_kpis(spark, sf0001).first()
    batch = log_reports.batch_summary_kpis(spark, sf0001).first()
    assert totals["api"][1] == api.predictions and totals["batch"][1] == batch.predictions
    direct = spark.read.parquet(os.path.join(sf0001, "prediction_logs.parquet")) \
        .groupBy("prediction_source", "department_name", "churn_risk_label").count()
    assert normalise(table.select("prediction_source", "department_name", "churn_risk_label",
                                  "predictions").collect()) == normalise(direct.collect())


def test_monitor_rollup_gives_the_report_panels(spark, sf0001, tmp_path):
    import pytest as _pytest
    src = str(tmp_path / "in")
    _split_table(sf0001, "prediction_logs", src, 2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    monitor.start_monitor(spark, src, out, ck, available_now=True).awaitTermination()
    panels = monitor.rollup(monitor.current_monitor(spark, out), "batch")
    kpis, direct = panels["summary_kpis"].first(), log_reports.batch_summary_kpis(spark, sf0001).first()
    assert (kpis.predictions, kpis.high_count) == (direct.predictions, direct.high_count)
    assert kpis.mean_probability == _pytest.approx(direct.mean_probability, abs=1e-4)
    got = {r.churn_risk_label: r.predictions for r in panels["risk_band_counts"].collect()}
    assert got == {r.churn_risk_label: r.predictions
                   for r in log_reports.batch_risk_band_counts(spark, sf0001).collect()}
    volume = {r.department_name: r.predictions for r in panels["department_volume"].collect()}
    assert volume == {r.department_name: r.predictions
                      for r in log_reports.department_prediction_volume(spark, sf0001).collect()}


def _deliveries(folder, batches):
    """Files of made-up requests, one micro-batch each: (id, day, salary)."""
    os.makedirs(os.path.join(folder, "score_requests.parquet"))
    body = ('{"department_name": "Sales", "gender": "F", "job_title": "Rep", "salary": %s, "performance_score": 3,'
            ' "engagement_score": 3, "absenteeism_rate": 0.1, "overtime_hours_monthly": 5, "promoted_last_2y": false}')
    for i, rows in enumerate(batches):
        table = pa.table({
            "request_id": [r[0] for r in rows],
            "received_at": pa.array([pd.Timestamp(2024, 12, r[1]) for r in rows], pa.timestamp("us")),
            "body": pa.array([None if r[2] is None else body % r[2] for r in rows], pa.string())})
        path = os.path.join(folder, "score_requests.parquet", f"part-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000_000 + i, 1_000_000_000 + i))
