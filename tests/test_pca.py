"""PCA residuals agree with a direct numpy computation on the stored readings."""

from __future__ import annotations

import os

import duckdb
import numpy as np

from flowlens.operators.timeseries import SENSOR_COLUMNS
from flowlens.plans import sensors


def _numpy_residuals(path: str, k: int = 15) -> dict:
    con = duckdb.connect()
    df = con.execute(f"SELECT * FROM read_parquet('{path}')").df()
    out = {}
    for net, rows in df.groupby("network_id"):
        train = rows[rows["source_file"] == "train_clean.csv"]
        lo, hi = train[SENSOR_COLUMNS].min(), train[SENSOR_COLUMNS].max()
        used = [c for c in SENSOR_COLUMNS if lo[c] < hi[c]]
        tr = train.dropna(subset=used)
        mu, sd = tr[used].mean(), tr[used].std(ddof=0)
        z = ((tr[used] - mu) / sd).to_numpy()
        vals, vecs = np.linalg.eigh(z.T @ z / len(z))
        comps = vecs[:, np.argsort(vals)[::-1][:k]]
        full = rows.dropna(subset=used)
        zz = ((full[used] - mu) / sd).to_numpy()
        res = (zz ** 2).sum(axis=1) - ((zz @ comps) ** 2).sum(axis=1)
        out.update(dict(zip(full["reading_id"].tolist(), np.maximum(res, 0.0).tolist())))
    return out


def test_pca_residuals_match_numpy(spark, small_dir):
    want = _numpy_residuals(os.path.join(small_dir, "sensor_readings.parquet"))
    got = {r.reading_id: r.residual for r in sensors.pca_reconstruction_errors(spark, small_dir).collect()}
    assert set(got) == set(want)
    for rid, value in want.items():
        assert abs(got[rid] - value) <= 1e-6 * max(1.0, abs(value))
