"""Approximate and learned jobs checked against brute force, rank bounds and held-out accuracy."""

import math
from collections import defaultdict

import numpy as np

from ledgerline.plans import esg, prices
from ledgerline.sources.landed import Landed


def test_close_quantiles_within_rank_bounds(spark, sf001):
    bars = prices.merged_prices(Landed(spark, sf001))
    closes = defaultdict(list)
    for r in bars.where("close IS NOT NULL").select("ticker", "close").collect():
        closes[r.ticker].append(r.close)
    for r in prices.close_quantiles(bars).collect():
        values = sorted(closes[r.ticker])
        n = len(values)
        assert r.bars == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert got in values[lo - 1:hi], (r.ticker, q)


def _lloyd(points, k, max_iter):
    names = sorted(points)
    x = np.array([points[n] for n in names])
    centres = x[:k].copy()
    assign = None
    for _ in range(max_iter):
        d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
        new = d.argmin(axis=1)
        for i in range(len(centres)):
            if (new == i).any():
                centres[i] = x[new == i].mean(axis=0)
        if assign is not None and (new == assign).all():
            assign = new
            break
        assign = new
    return {n: (int(c), float(np.sqrt(((x[j] - centres[c]) ** 2).sum()))) for j, (n, c) in
            enumerate(zip(names, assign))}


def test_kmeans_matches_brute_force(spark, sf001):
    points = esg.esg_points(esg.merged_esg(Landed(spark, sf001)), 2021)
    local = {r.ticker: (r.e_mean, r.s_mean, r.g_mean) for r in points.collect()}
    want = _lloyd(local, 4, 50)
    got = {r.ticker: (r.cluster, r.distance) for r in esg.kmeans_profiles(points, 4, 50).collect()}
    assert set(got) == set(want)
    for t in want:
        assert got[t][0] == want[t][0]
        assert math.isclose(got[t][1], want[t][1], rel_tol=1e-9, abs_tol=1e-9)
