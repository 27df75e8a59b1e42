"""Jobs on single captures against their reference SQL, and on small made-up captures."""

from __future__ import annotations

import os

import pytest

from flowlens.plans import captures as jobs
from tests.oracle_util import assert_same, duck

CASES = [
    (jobs.control_server_candidates, jobs.CONTROL_SERVER_CANDIDATES_SQL),
    (jobs.host_behaviour_timeline, jobs.HOST_BEHAVIOUR_TIMELINE_SQL),
    (jobs.fingerprint_transfer, jobs.FINGERPRINT_TRANSFER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    found = job(spark, path)
    assert_same(found, duck(path), sql)


def write_tables(spark, folder, flows, labels):
    """Store made-up flows (capture, source, destination, protocol) of one packet, a minute apart, and host labels."""
    rows = [(i, c, a, b, proto) for i, (c, a, b, proto) in enumerate(flows)]
    (spark.createDataFrame(rows, "flow_id long, capture_id int, src_addr string, dst_addr string, proto string")
     .selectExpr("*", "timestamp_seconds(1735689600 + 60 * flow_id) as start_time", "1L as tot_pkts", "'flow=Normal' as label")
     .write.parquet(f"{folder}/binetflows.parquet"))
    spark.createDataFrame(labels, "capture_id int, host string, status string").write.parquet(f"{folder}/host_labels.parquet")


def test_a_server_of_bots_is_a_candidate_unless_a_clean_host_uses_it(spark, tmp_path):
    flows = [(1, "bot1", "server", "tcp"), (1, "server", "bot2", "tcp"), (1, "bot1", "resolver", "udp"), (1, "bot2", "resolver", "udp"),
             (1, "clean", "resolver", "udp"), (1, "guest", "server", "tcp"), (1, "bot3", "bot3", "tcp"), (2, "clean", "server", "tcp")]
    write_tables(spark, tmp_path, flows, [(1, "bot1", "infected"), (1, "bot2", "infected"), (1, "bot2", "normal"), (1, "bot3", "infected"),
                                          (1, "clean", "normal"), (2, "clean", "normal")])
    found = jobs.control_server_candidates(spark, str(tmp_path)).collect()
    # bot3 only talks to itself, so two infected hosts are active
    assert [(r.capture_id, r.address, r.infected_hosts, r.other_hosts, r.flows) for r in found] == [(1, "server", 2, 1, 2)]


def test_fingerprints_carry_over_between_captures(spark, tmp_path):
    def sends(capture, host, protocols):
        return [(capture, host, "x", proto) for proto in protocols.split()]

    flows = (sends(1, "a", "tcp tcp udp icmp") + sends(2, "b", "tcp udp icmp") + sends(2, "c", "udp udp udp")
             + sends(3, "d", "udp udp udp") + sends(3, "e", "tcp udp icmp"))
    write_tables(spark, tmp_path, flows, [(1, "a", "infected"), (2, "b", "infected"), (3, "gone", "infected")])
    found = {r.capture_id: tuple(r)[1:] for r in jobs.fingerprint_transfer(spark, str(tmp_path)).collect()}
    # 'tcp udp icmp' is clean only in capture 3, so it is a fingerprint for that capture alone; 'tcp tcp udp' is one for 2 and 3
    assert found == {1: (0, 0, 0, 0, 1), 2: (1, 0, 0, 1, 1), 3: (2, 0, 1, 1, 1)}
