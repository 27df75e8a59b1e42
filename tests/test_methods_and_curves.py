"""ROC curves, byte-level profiles and the comparison of infection methods."""

from __future__ import annotations

import os
import random

import pytest
from flowlens.plans import classify, flows, profiling
from tests.oracle_util import assert_same, duck


def test_flow_forest(spark, mid_dir):
    points = classify.flow_classifier_roc(spark, mid_dir).orderBy("threshold").collect()
    rows = classify.flow_classification(spark, mid_dir)
    assert (points[0].tp, points[0].fp) == (rows.where("is_botnet").count(), rows.where("not is_botnet").count())
    assert points[0].auc >= 0.9 and 0 <= points[0].threshold and points[-1].threshold <= 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(flows.protocol_bytes_profile, flows.PROTOCOL_BYTES_PROFILE_SQL),
                                      (profiling.infection_method_comparison, profiling.INFECTION_METHOD_COMPARISON_SQL),
                                      (profiling.flow_score_roc, profiling.FLOW_SCORE_ROC_SQL),
                                      (flows.salient_flag_categories, flows.SALIENT_FLAG_CATEGORIES_SQL),
                                      (flows.cohort_profile_report, flows.COHORT_PROFILE_REPORT_SQL)], ids=lambda v: getattr(v, "__name__", ""))
def test_jobs_equal_sql(spark, data_root, folder, job, sql):
    folder = os.path.join(data_root, folder)
    assert_same(job(spark, folder), duck(folder), sql)
