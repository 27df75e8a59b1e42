"""How soon the detectors alarm in each attack, by plain loops over their alarms."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowlens.operators import timeseries as ts
from flowlens.plans import sensors
from flowlens.sources import tables


def test_delays_equal_plain_loops(spark, mid_dir):
    alarms = {}
    for r in sensors.alarm_hours(spark, mid_dir).collect():
        alarms.setdefault((r.detector, r.network_id, r.source_file), set()).add(r.ts)
    labelled = sensors.sensor_arma_detection(spark, mid_dir).where("alarm").collect()
    assert {r.ts for r in labelled if r.network_id == 0} == alarms["ar", 0, ts.TEST_FILE]
    windows = tables.attack_windows(spark, mid_dir).where(F.col("source_file") != ts.TRAIN_FILE).collect()
    hours = tables.sensor_readings(spark, mid_dir).select("network_id", "source_file", ts.parse_hour("datetime").alias("ts")).distinct().collect()
    found = {(r.window_id, r.detector): r for r in sensors.attack_detection_delay(spark, mid_dir).collect()}
    assert len(found) == 3 * len(windows) > 0
    for w in windows:
        period = (w.network_id, w.source_file)
        others = [v for v in windows if (v.network_id, v.source_file) == period]
        quiet = [h.ts for h in hours if (h.network_id, h.source_file) == period and not any(v.start_time <= h.ts <= v.end_time for v in others)]
        for detector in ("ar", "pca", "sax"):
            hit = alarms.get((detector, *period), set())
            inside = sorted(t for t in hit if w.start_time <= t <= w.end_time)
            r = found[w.window_id, detector]
            assert (r.network_id, r.source_file, r.alarm_hours, r.first_alarm) == (*period, len(inside), inside[0] if inside else None)
            assert r.delay_hours == ((inside[0] - w.start_time).total_seconds() / 3600 if inside else None)
            assert abs(r.quiet_share - sum(t in hit for t in quiet) / len(quiet)) < 1e-12
