"""Host profiling jobs against their reference SQL on the stored tables (small and odd folders)."""

from __future__ import annotations

import os

import pytest

from flowlens.plans import profiling as jobs
from tests.oracle_util import assert_same, duck

CASES = [
    (jobs.protocol_state_windows, jobs.PROTOCOL_STATE_WINDOWS_SQL),
    (jobs.host_transition_model, jobs.HOST_TRANSITION_MODEL_SQL),
    (jobs.markov_similarity_scores, jobs.MARKOV_SIMILARITY_SCORES_SQL),
    (jobs.markov_profile_detection, jobs.MARKOV_PROFILE_DETECTION_SQL),
    (jobs.score_separation_report, jobs.SCORE_SEPARATION_REPORT_SQL),
    (jobs.profile_threshold_sweep, jobs.PROFILE_THRESHOLD_SWEEP_SQL),
    (jobs.flow_score_roc, jobs.FLOW_SCORE_ROC_SQL),
    (jobs.fingerprint_host_matches, jobs.FINGERPRINT_HOST_MATCHES_SQL),
    (jobs.protocol_markov_similarity, jobs.PROTOCOL_MARKOV_SIMILARITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)
