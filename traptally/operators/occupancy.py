"""How many sites a species occupies, allowing for sites where it was there but never seen.

The single-season occupancy model: a site is occupied with probability psi, and an
occupied site shows the species on a day with probability p.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _log(x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(x)


def _times(n: np.ndarray, log: np.ndarray) -> np.ndarray:
    """n * log, with 0 for no cases of an impossible event."""
    return np.where(n == 0, 0.0, n * np.where(n == 0, 0.0, log))


def log_likelihood(psi: np.ndarray, p: np.ndarray, days: np.ndarray, detected: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """The log-likelihood of each pair (psi, p); ``sites`` sites have ``days`` days and ``detected`` detections."""
    seen = detected > 0
    total = _times(np.float64(sites[seen].sum()), _log(psi))
    total = total + _times(np.float64((sites * detected)[seen].sum()), _log(p)) + _times(np.float64((sites * (days - detected))[seen].sum()), _log(1 - p))
    missed = (1 - p)[:, None] ** days[~seen][None, :]
    return total + _times(np.broadcast_to(sites[~seen], missed.shape), _log(psi[:, None] * missed + 1 - psi[:, None])).sum(axis=1)


def _best_psi(p: np.ndarray, days: np.ndarray, detected: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """The most likely psi for each p: where the derivative, which falls with psi, is 0."""
    seen = sites[detected > 0].sum()
    never, of = 1 - (1 - p)[:, None] ** days[detected == 0][None, :], sites[detected == 0]
    low, high = np.zeros_like(p), np.ones_like(p)
    for _ in range(60):
        psi = (low + high) / 2
        rises = seen / psi > (of * never / (1 - psi[:, None] * never)).sum(axis=1)
        low, high = np.where(rises, psi, low), np.where(rises, high, psi)
    return np.where(high == 1.0, 1.0, low)


def fit_occupancy(days: np.ndarray, detected: np.ndarray, sites: np.ndarray) -> tuple[float, float, float]:
    """The most likely (psi, p) and their log-likelihood, by a search over p that narrows around its best point."""
    if not (detected > 0).any():
        return 0.0, 0.0, 0.0
    low, high = 0.0, 1.0
    best = (-np.inf, 1.0, 1.0)
    for _ in range(8):
        p = np.linspace(low, high, 401)
        psi = _best_psi(p, days, detected, sites)
        found = log_likelihood(psi, p, days, detected, sites)
        at = int(np.argmax(found))
        best = max(best, (float(found[at]), float(psi[at]), float(p[at])))
        low, high = p[max(at - 2, 0)], p[min(at + 2, 400)]
    return best[1], best[2], best[0]


def occupancy_estimates(history: DataFrame) -> DataFrame:
    """Per season and species: ``n_sites``, ``n_sites_found``, ``occupancy``, ``detection`` and ``log_likelihood``.

    ``history`` has a row per season, site and species with ``n_days_active`` and
    ``n_days_detected``. Sites with equal numbers count as one row with a weight, so a
    task sees at most as many rows as a season has pairs of day numbers, however many
    sites there are.
    """
    weights = history.groupBy("season", "species", "n_days_active", "n_days_detected").agg(F.count(F.lit(1)).alias("sites"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        days, detected, sites = (group[c].to_numpy(np.float64) for c in ("n_days_active", "n_days_detected", "sites"))
        psi, p, found = fit_occupancy(days, detected, sites)
        return pd.DataFrame({"season": group["season"].iloc[:1], "species": group["species"].iloc[:1], "n_sites": int(sites.sum()),
                             "n_sites_found": int(sites[detected > 0].sum()), "occupancy": psi, "detection": p, "log_likelihood": found})

    return weights.groupBy("season", "species").applyInPandas(
        fit, "season string, species string, n_sites long, n_sites_found long, occupancy double, detection double, log_likelihood double")
