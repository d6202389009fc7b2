"""Forecast of each store's sale lines per day, to plan staff.

Counts per store and day are small and noisy, while the calendar moves all
stores alike. So the chain's daily totals give the season, weekday and trend
once, and every store is then fitted by itself, in parallel: its size, its own
weekdays and its own trend, relative to what the chain's calendar expects. Both
are Poisson regressions with a logarithmic link, so effects multiply and no
forecast is negative. Penalties pull effects that a short history cannot support
towards none.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORECAST_DAYS = 28
#: Strength with which effects are pulled towards none, in sale lines: size, trend a year, weekdays, months.
CHAIN_PENALTY = (1e-6, 100.0, 1.0, 1.0)
STORE_PENALTY = (1e-6, 400.0, 40.0)
#: Days after which a store's own past counts half as much.
HALF_LIFE_DAYS = 270.0
FORECAST = "store_id long, forecast_date date, expected_lines double"


def calendar_effects(days: np.ndarray, as_of: int, months: bool) -> np.ndarray:
    """Columns of the regression for days since 1970: one, years before ``as_of``, weekdays and, if asked for, months."""
    dates = days.astype("datetime64[D]")
    weekday = (days[:, None] - 4) % 7 == np.arange(7)
    columns = [np.ones((len(days), 1)), (days[:, None] - as_of) / 365.25, weekday]
    if months:
        columns.append(dates.astype("datetime64[M]").astype(int)[:, None] % 12 == np.arange(12))
    return np.hstack(columns).astype(float)


def penalties(strength: tuple[float, ...]) -> np.ndarray:
    return np.repeat(strength, (1, 1, 7, 12)[: len(strength)])


def fit_poisson(effects: np.ndarray, counts: np.ndarray, expected: np.ndarray, weight: np.ndarray, penalty: np.ndarray, steps: int = 25) -> np.ndarray:
    """Coefficients b that explain ``counts`` by ``expected * exp(effects @ b)``, by damped Newton steps."""
    b = np.zeros(effects.shape[1])
    b[0] = np.log((weight @ counts + 0.5) / (weight @ expected + 0.5))

    def loss(b):
        rate = np.clip(effects @ b, -20, 20)
        return weight @ (expected * np.exp(rate) - counts * rate) + penalty @ b**2 / 2

    now = loss(b)
    for _ in range(steps):
        mean = weight * expected * np.exp(np.clip(effects @ b, -20, 20))
        slope = effects.T @ (mean - weight * counts) + penalty * b
        step = np.linalg.solve((effects.T * mean) @ effects + np.diag(penalty + 1e-9), slope)
        while (after := loss(b - step)) > now and np.abs(step).max() > 1e-9:
            step /= 2
        b, gain, now = b - step, now - after, after
        if gain < 1e-9 * abs(now):
            break
    return b


def store_traffic_forecast(facts: DataFrame, as_of: dt.date, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected sale lines of every store on each of the ``days`` days from ``as_of`` on.

    Columns: ``store_id, forecast_date, expected_lines``. The history is what
    was sold before ``as_of``; lines without store or date are left out, and a
    store without history has no forecast. Only the chain's total per day, one
    row a day, is fetched; a store's history is one row per day in one task.
    """
    history = facts.where(F.col("store_id").isNotNull() & (F.col("transaction_date") < F.lit(as_of)))
    daily = history.groupBy("store_id", F.unix_date("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("lines"))
    chain = daily.groupBy("day").agg(F.sum("lines").alias("lines")).toPandas().sort_values("day")
    start = (as_of - dt.date(1970, 1, 1)).days
    first = int(chain["day"].min()) if len(chain) else start
    past, future = np.arange(first, start), np.arange(start, start + days)
    totals = np.zeros(len(past))
    totals[chain["day"].to_numpy(int) - first] = chain["lines"]
    everything = np.concatenate([past, future])
    effects = calendar_effects(everything, start, months=True)
    known = effects[: len(past)]
    chain_fit = fit_poisson(known, totals, np.ones(len(past)), np.ones(len(past)), penalties(CHAIN_PENALTY)) if len(past) else np.zeros(effects.shape[1])
    expected = np.exp(effects @ chain_fit)

    def forecast(store: pd.DataFrame) -> pd.DataFrame:
        opened = int(store["day"].min())
        counts = np.zeros(start - opened)
        counts[store["day"].to_numpy(int) - opened] = store["lines"]
        own = calendar_effects(np.arange(opened, start + days), start, months=False)
        season = expected[opened - first :]
        weight = 0.5 ** (np.arange(len(counts), 0, -1) / HALF_LIFE_DAYS)
        fit = fit_poisson(own[: len(counts)], counts, season[: len(counts)], weight, penalties(STORE_PENALTY))
        lines = season[len(counts) :] * np.exp(np.clip(own[len(counts) :] @ fit, -20, 20))
        dates = future.astype("datetime64[D]").astype(object)
        return pd.DataFrame({"store_id": store["store_id"].iloc[0], "forecast_date": dates, "expected_lines": lines})

    return daily.groupBy("store_id").applyInPandas(forecast, FORECAST)
