"""Physical plans: no row-at-a-time Python UDFs, no cartesian products, and pushed-down flow scans."""

from __future__ import annotations


import pytest

from flowlens.plans import flows, profiling, sensors, similarity, sketches

JOBS = [flows.botnet_fingerprint_mining, flows.top_ngrams, flows.connection_count_profiles,
        profiling.host_transition_model, sketches.count_min_ngram_estimates, similarity.minhash_signatures,
        sensors.sensor_correlation_matrix, sensors.moving_average_forecast]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_flow_scan_is_pruned_and_filtered(spark, small_dir):
    df = flows.botnet_fingerprint_mining(spark, small_dir)
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "flow_id" in line]
    assert scan and all("dst_addr" not in line and "tot_bytes" not in line for line in scan)
    assert "StringContains(label,Background)" in text
