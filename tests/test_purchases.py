"""The purchase model against a plain count of every user's days."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from numpy_models import minimum, objective

from sparselogit.plans.purchases import activity_observations, daily_counts, purchase_model

EVENTS = "event_id long, ts timestamp, user_id long, event_type string, value double, props string"
START = dt.datetime(2024, 2, 20, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def log():
    """A made-up log of 25 days: one very active user, quiet weeks, repeated rows and missing fields."""
    pick = random.Random(3)
    rows = []
    for i in range(900):
        user = 0 if i % 3 == 0 else pick.randrange(1, 30)
        at = START + dt.timedelta(seconds=pick.randrange(25 * 86_400))
        rows.append((i, at, user, pick.choice(["view", "view", "Click", "purchase", ""]), 1.0, None))
    rows += [(0, START, 5, "view", 1.0, None), (1, START + dt.timedelta(days=25, seconds=-1), 5, "view", 1.0, None)]
    rows += rows[:50]
    return rows + [(1, None, 1, "view", 1.0, None), (2, START - dt.timedelta(days=90), None, "view", 1.0, None),
                   (3, START + dt.timedelta(days=90), 1, None, 1.0, None)]


def plain_observations(log):
    counts, types = Counter(), sorted({r[3] for r in log if r[3] is not None})
    for _, at, user, kind, *_ in {r for r in log if None not in r[1:4]}:
        counts[user, (at - START).days, kind] += 1
    found = {}
    for user in {u for u, _, _ in counts}:
        for day in range(7, 25):
            x = [sum(counts[user, day - k, t] for k in range(1, 8)) for t in types]
            if any(x):
                found[user, day] = ([1.0, *x], 1 if counts[user, day, "purchase"] else -1, "test" if day > 17 else "train")
    return found, ["constant"] + [f"n_{t}" for t in types]


def test_each_day_is_described_by_the_seven_days_before_it(spark, log):
    want, want_names = plain_observations(log)
    rows, names = activity_observations(daily_counts(spark.createDataFrame(log, EVENTS)))
    start = (START - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).days
    assert names == want_names
    assert {(r[0], r[1] - start): tuple(r)[2:] for r in rows.collect()} == want


def test_the_model_is_the_minimum_over_the_training_days(spark, log):
    want, names = plain_observations(log)
    X, y = (np.array([r[i] for r in want.values() if r[2] == "train"], float) for i in (0, 1))
    T, t = (np.array([r[i] for r in want.values() if r[2] == "test"], float) for i in (0, 1))
    got = purchase_model(spark, spark.createDataFrame(log, EVENTS)).toPandas().set_index("feature").loc[names]
    beta = got.coefficient.to_numpy()
    assert objective(X, y, beta, 1.0) <= minimum(X, y, 1.0) * (1 + 1e-7)
    assert got["mean"].to_numpy() == pytest.approx(X.mean(axis=0))
    assert set(zip(got.n_train, got.n_test, got.n_correct)) == {(len(y), len(t), int((np.where(T @ beta > 0, 1, -1) == t).sum()))}


def test_an_empty_log_gives_a_model_of_zeros(spark):
    assert [tuple(r) for r in purchase_model(spark, spark.createDataFrame([], EVENTS)).collect()] == [("constant", None, 0.0, 0, 0, 0)]
