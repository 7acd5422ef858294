"""Pair statistics of two tiles of tickers, computed with matrix products inside one task.

Imports nothing from the rest of the package, so it is shipped to the
workers by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def tile_pair_sums(pdf: pd.DataFrame, block_days: int) -> pd.DataFrame:
    """Sums over shared dates for every ticker pair a < b of one (sector, pair of tiles).

    Input columns: sector, tile_a, tile_b, tile, ticker, days, rets, the last two as arrays; tiles
    follow the order of tickers.  With X and Y the dates x tickers matrices of the two tiles' returns
    (0 where missing) and M and N their presence masks, the pair sums are entries of M'N, X'N, M'Y,
    (X*X)'N, M'(Y*Y) and X'Y.  The matrices hold ``block_days`` dates at a time.
    """
    pdf = pdf.sort_values("ticker")
    tickers, tile = pdf["ticker"].to_numpy(), pdf["tile"].to_numpy()
    a, b = np.flatnonzero(tile == pdf["tile_a"].iloc[0]), np.flatnonzero(tile == pdf["tile_b"].iloc[0])
    column = np.repeat(np.arange(len(pdf)), pdf["days"].map(len))
    dates, row = np.unique(np.concatenate(pdf["days"].to_list()), return_inverse=True)
    rets = np.concatenate(pdf["rets"].to_list())
    sums = np.zeros((6, len(a), len(b)))
    for start in range(0, len(dates), block_days):
        block = (row >= start) & (row < start + block_days)
        wide = np.full((min(block_days, len(dates) - start), len(pdf)), np.nan)
        wide[row[block] - start, column[block]] = rets[block]
        present, wide = (~np.isnan(wide)).astype(float), np.nan_to_num(wide)
        x, m, y, k = wide[:, a], present[:, a], wide[:, b], present[:, b]
        for total, (left, right) in zip(sums, ((m, k), (x, k), (m, y), (x * x, k), (m, y * y), (x, y))):
            total += left.T @ right
    at = np.nonzero((sums[0] > 0) & (a[:, None] < b))
    n, sx, sy, sxx, syy, sxy = (total[at] for total in sums)
    return pd.DataFrame({"sector": pdf["sector"].iloc[0], "ticker_a": tickers[a[at[0]]], "ticker_b": tickers[b[at[1]]],
                         "n": n.astype("int64"), "sx": sx, "sy": sy, "sxx": sxx, "syy": syy, "sxy": sxy})
