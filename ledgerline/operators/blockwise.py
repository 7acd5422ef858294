"""NumPy steps that work on one bounded block inside a task.

Imports nothing from the rest of the package, so it is shipped to the workers by value.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd


def nearest_in_tile(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each asking ticker of a pair of tiles, the ``k`` nearest tickers of the other tile.

    Input columns: asks (whether the row is on the asking side), ticker, places (whole numbers).
    The distance is the sum of squared differences; the smaller ticker wins ties.
    """
    asking, others = pdf[pdf["asks"]], pdf[~pdf["asks"]].sort_values("ticker")
    found = []
    places = np.array(others["places"].tolist(), np.int64).reshape(len(others), -1)
    names = others["ticker"].to_numpy()
    for ticker, own in zip(asking["ticker"], asking["places"]):
        distance = ((places - np.asarray(own, np.int64)) ** 2).sum(axis=1)
        distance, peers = distance[names != ticker], names[names != ticker]
        best = np.argsort(distance, kind="stable")[:k]
        found.append(pd.DataFrame({"ticker": ticker, "peer": peers[best], "distance": distance[best]}))
    return pd.concat(found) if found else pd.DataFrame({"ticker": [], "peer": [], "distance": []})


def resampled_losses(pdf: pd.DataFrame, horizon: int, trials: int, chances: tuple[float, ...]) -> pd.DataFrame:
    """One ticker's losses over ``horizon`` days, exceeded with each of ``chances``.

    Every day of every trial takes one of the returns at random.  The ticker seeds the draws and
    returns are taken in order of size, so equal data give equal losses.
    """
    ticker = pdf["ticker"].iloc[0]
    growth = np.sort(1 + pdf["ret"].to_numpy())
    draws = np.random.default_rng(zlib.crc32(ticker.encode())).integers(0, len(growth), (horizon, trials), np.int32)
    # Sorted draws: the same returns always multiply to the same number.
    draws.sort(axis=0)
    total = np.ones(trials)
    for day in draws:
        total *= growth[day]
    losses = np.quantile(1 - total, [1 - c for c in chances], method="inverted_cdf")
    return pd.DataFrame([[ticker, len(growth), *losses]])
