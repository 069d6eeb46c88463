"""Volatility stretches and monthly part results on made-up prices."""

import datetime
from itertools import combinations

import numpy as np
import pytest

from tickerlake.operators.monthly import monthly_parts
from tickerlake.operators.regimes import CALMEST, PRICE, cut_runs, volatility_regimes


def cost(returns, ends):
    starts = [0, *ends[:-1]]
    return sum((b - a) * np.log(max(np.mean(returns[a:b] ** 2), CALMEST)) + PRICE * np.log(len(returns)) for a, b in zip(starts, ends))


def test_cut_is_the_cheapest_of_all():
    rng = np.random.RandomState(1)
    for n in (0, 1, 3, 5, 6, 7, 14):
        for _ in range(20):
            returns = rng.standard_normal(n) * rng.choice([0, 1e-3, 1, 1e6], n)
            cuts = [[*c, n] for k in range(n // 3 + 1) for c in combinations(range(3, n), k) if all(b - a >= 3 for a, b in zip([0, *c], [*c, n]))]
            found = cut_runs(returns, shortest=3)
            assert found == ([n] if n else []) if n < 6 else found in cuts and cost(returns, found) <= min(cost(returns, c) for c in cuts) + 1e-9


def test_planted_changes_are_found(spark):
    rng, first = np.random.RandomState(2), datetime.date(2020, 1, 1)
    scale = np.repeat([0.01, 0.05, 0.01], [300, 200, 250])
    rows = [("A", first + datetime.timedelta(n), float(r)) for n, r in enumerate(rng.standard_normal(750) * scale)]
    rows += [("B", first, None), ("C", first, 0.5), ("C", first + datetime.timedelta(1), None)]
    got = volatility_regimes(spark.createDataFrame(rows, "ticker STRING, stock_date DATE, daily_return DOUBLE")).orderBy("ticker", "start_date").collect()
    assert [r.ticker for r in got] == ["A", "A", "A", "C"] and tuple(got[3]) == ("C", first, first, 1, 0.5)
    assert sum(r.returns for r in got[:3]) == 750 and abs(got[0].returns - 300) < 10 and abs(got[1].returns - 200) < 15
