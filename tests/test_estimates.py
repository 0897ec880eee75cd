"""Approximate reports against exact brute-force answers, and held-out accuracy
of the meal-type model."""

from __future__ import annotations

import pandas as pd
import pytest

from mealgrid import jobs
from mealgrid.operators.quality import MEAL_TYPES


@pytest.fixture(scope="module")
def entries(sf01):
    log = pd.read_parquet(f"{sf01}/consumption.parquet")
    return log.drop_duplicates("entry_id")


def _relative_errors(estimates: pd.Series, exact: pd.Series) -> pd.Series:
    return (estimates - exact).abs() / exact


def test_food_reach_within_bounds(spark, sf01, entries):
    got = jobs.run_approx_food_reach(spark, sf01).toPandas().set_index("food_id")
    exact = entries.groupby("food_id").agg(entries_n=("entry_id", "size"), users=("user_id", "nunique"))
    assert set(got.index) == set(exact.index)
    assert (got["entries"] == exact.loc[got.index, "entries_n"]).all()
    err = _relative_errors(got["reach_estimate"], exact.loc[got.index, "users"])
    assert (err <= 0.10).all()
    assert (err <= 0.05).mean() >= 0.95


def test_daily_active_users_within_bounds(spark, sf01, entries):
    got = jobs.run_approx_daily_active_users(spark, sf01).toPandas()
    got["date"] = pd.to_datetime(got["date"])
    got = got.set_index("date")
    e = entries.assign(date=pd.to_datetime(entries["date"]))
    exact = e.groupby("date").agg(entries_n=("entry_id", "size"), users=("user_id", "nunique"))
    assert set(got.index) == set(exact.index)
    assert (got["entries"] == exact.loc[got.index, "entries_n"]).all()
    err = _relative_errors(got["active_users_estimate"], exact.loc[got.index, "users"])
    assert (err <= 0.10).all()
    assert (err <= 0.05).mean() >= 0.95


def test_calorie_quantiles_rank_error(spark, sf01, entries):
    got = jobs.run_approx_daily_calorie_quantiles(spark, sf01).toPandas().set_index("user_id")
    daily = entries.groupby(["user_id", "date"])["calories"].sum().reset_index()
    for user_id, group in daily.groupby("user_id"):
        totals = group["calories"].tolist()
        days = len(totals)
        row = got.loc[user_id]
        assert row["days"] == days
        for q, col in ((0.5, "p50_daily_calories"), (0.9, "p90_daily_calories")):
            value = row[col]
            assert value in totals
            below = sum(1 for t in totals if t <= value)
            assert q * days - 0.01 * days - 1 <= below <= q * days + 0.01 * days + 1


def test_meal_type_imputation_held_out_accuracy(spark, sf01, entries):
    got = jobs.run_meal_type_imputation(spark, sf01).toPandas()
    assert got["predicted_meal_type"].isin(MEAL_TYPES).all()
    labelled = entries[entries["meal_type"].isin(MEAL_TYPES)]
    held = labelled[labelled["entry_id"] % 10 == 0].set_index("entry_id")
    expected_ids = set(held.index) | set(entries.loc[~entries["meal_type"].isin(MEAL_TYPES), "entry_id"])
    assert set(got["entry_id"]) == expected_ids
    preds = got[got["held_out"]].set_index("entry_id")["predicted_meal_type"]
    preds = preds[preds.index.isin(held.index)]
    truth = held.loc[preds.index, "meal_type"]
    accuracy = (preds == truth).mean()
    majority = truth.value_counts(normalize=True).max()
    assert accuracy >= 0.70
    assert accuracy >= majority + 0.25
