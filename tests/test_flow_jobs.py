"""Flow jobs against their reference SQL on the stored tables (small and odd folders)."""

from __future__ import annotations

import os

import pytest

from flowlens.plans import flows as jobs
from tests.oracle_util import assert_same, duck

CASES = [
    (jobs.flows_without_background, jobs.FLOWS_WITHOUT_BACKGROUND_SQL),
    (jobs.infected_host_flows, jobs.INFECTED_HOST_FLOWS_SQL),
    (jobs.tag_seed_host_flows, jobs.TAG_SEED_HOST_FLOWS_SQL),
    (jobs.self_connection_flows, jobs.SELF_CONNECTION_FLOWS_SQL),
    (jobs.host_peer_counts, jobs.HOST_PEER_COUNTS_SQL),
    (jobs.distinct_connections, jobs.DISTINCT_CONNECTIONS_SQL),
    (jobs.column_cardinality, jobs.COLUMN_CARDINALITY_SQL),
    (jobs.label_value_counts, jobs.LABEL_VALUE_COUNTS_SQL),
    (jobs.host_feature_sums, jobs.HOST_FEATURE_SUMS_SQL),
    (jobs.cohort_profile_report, jobs.COHORT_PROFILE_REPORT_SQL),
    (jobs.protocol_shares_by_cohort, jobs.PROTOCOL_SHARES_BY_COHORT_SQL),
    (jobs.salient_flag_categories, jobs.SALIENT_FLAG_CATEGORIES_SQL),
    (jobs.flow_symbols, jobs.FLOW_SYMBOLS_SQL),
    (jobs.protocol_codes_first_seen, jobs.PROTOCOL_CODES_FIRST_SEEN_SQL),
    (jobs.packet_rank_bins, jobs.PACKET_RANK_BINS_SQL),
    (jobs.host_symbol_ngrams, jobs.HOST_SYMBOL_NGRAMS_SQL),
    (jobs.global_ngram_counts, jobs.GLOBAL_NGRAM_COUNTS_SQL),
    (jobs.top_ngrams, jobs.TOP_NGRAMS_SQL),
    (jobs.connection_flows, jobs.CONNECTION_FLOWS_SQL),
    (jobs.connection_presence_profiles, jobs.CONNECTION_PRESENCE_PROFILES_SQL),
    (jobs.connection_count_profiles, jobs.CONNECTION_COUNT_PROFILES_SQL),
    (jobs.botnet_fingerprint_mining, jobs.BOTNET_FINGERPRINT_MINING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), duck(path), sql)
