"""The models recover signals planted in small built price series (held-out accuracy, known regimes)."""

from __future__ import annotations

import datetime as dt
import math
import random

from coinledger import ml
from coinledger.jobs.context import Tables
from coinledger.operators.facts import clean_facts
from coinledger.ml import held_out_accuracy, momentum_sign_classifier, volatility_clusters

START = dt.date(2025, 1, 1)


def _clean(spark, paths):
    rows = [(cid, START + dt.timedelta(days=k), p) for cid, series in paths.items() for k, p in enumerate(series)]
    return spark.createDataFrame(rows, "id string, date date, current_price double")


def test_sign_classifier_learns_persistent_trends(spark):
    rnd = random.Random(3)
    paths = {}
    for c in range(12):
        drift = 0.02 if c % 2 == 0 else -0.02
        p, series = 100.0, []
        for _ in range(140):
            p *= math.exp(drift + rnd.gauss(0, 0.004))
            series.append(p)
        paths[f"c{c}"] = series
    scored = momentum_sign_classifier(_clean(spark, paths))
    assert {r.split for r in scored.select("split").distinct().collect()} == {"train", "test"}
    last_train = scored.where("split = 'train'").agg({"date": "max"}).first()[0]
    first_test = scored.where("split = 'test'").agg({"date": "min"}).first()[0]
    assert last_train < first_test
    acc = held_out_accuracy(scored).first()
    assert acc.n > 100 and acc.accuracy > 0.95


def test_volatility_regimes_are_ordered(spark):
    rnd = random.Random(5)
    levels = {"calm": 0.002, "mid": 0.02, "wild": 0.1}
    paths = {}
    for name, sd in levels.items():
        for c in range(4):
            p, series = 100.0, []
            for _ in range(90):
                p *= math.exp(rnd.gauss(0, sd))
                series.append(p)
            paths[f"{name}{c}"] = series
    out = {r.id: r.regime for r in volatility_clusters(_clean(spark, paths), k=3).collect()}
    for c in range(4):
        assert out[f"calm{c}"] == 0 and out[f"mid{c}"] == 1 and out[f"wild{c}"] == 2


def test_models_accept_an_empty_table(spark, sf0001):
    nothing = clean_facts(Tables(spark, sf0001).daily_facts).where("false")
    assert ml.momentum_sign_classifier(nothing).isEmpty() and ml.volatility_clusters(nothing).isEmpty()
