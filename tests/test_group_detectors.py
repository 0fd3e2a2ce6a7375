"""Detectors per folder, month and operating condition, and the jobs that watch detectors, against plain Python."""

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from tests import plain_detector as plain
from wearwatch.plans import conditions
from wearwatch.plans.workspace import Workspace
from wearwatch.schema import SENSORS, SETTINGS
from wearwatch.sources.readings import clean_readings

fleet, unit = (lambda r: r["fd_id"]), (lambda r: r["unit"])


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def rows(spark, folder):
    found = defaultdict(list)
    for r in Workspace.of(spark, folder).clean.collect():
        found[r.split].append(r.asDict())
    return found


@pytest.fixture(scope="module")
def healthy(rows):
    return plain.healthy_of(rows["train"], unit)


@pytest.fixture(scope="module")
def labels(spark, folder):
    return {r.unit: r.rul for r in spark.read.parquet(f"{folder}/rul_truth.parquet").collect()}


def keyed(df, n):
    found = [tuple(r) for r in df.collect()]
    out = {r[:n]: r[n:] for r in found}
    assert len(out) == len(found)
    return out


def condition(r):
    away = lambda x: None if x is None else math.copysign(math.floor(abs(x) + 0.5), x) + 0.0
    return (r["fd_id"], *(away(r[s]) for s in SETTINGS))


def test_condition_profile(spark, folder, rows):
    want = {}
    for split, own in rows.items():
        groups = defaultdict(list)
        for r in own:
            groups[condition(r)].append(r)
        for (fd, *c), members in groups.items():
            for s in SENSORS:
                values = [r[s] for r in members if r[s] is not None]
                var = plain.moments(values)[1]
                want[fd, split, *c, s] = (len(members), len(values), var, var is not None and var < 1e-4)
    plain.assert_rows(keyed(conditions.operating_condition_profile(spark, folder), 6), want)


def test_condition_aware_detector(spark, folder, rows, healthy, labels):
    stats = plain.fit(rows["train"], healthy, condition)

    def scores(some):
        out = []
        for own in plain.series_of(some, unit).values():
            known = [{} if None in condition(r) else stats.get(condition(r), {}) for r in own]
            z = [{s: plain.z_score(r[s], *ms) for s, ms in k.items()} for r, k in zip(own, known)]
            for i, r in enumerate(own):
                means = []
                for s in SENSORS:
                    last = [x[s] for x in z[max(0, i - 4):i + 1] if x.get(s) is not None]
                    if last:
                        means.append(math.inf if any(map(math.isinf, last)) else abs(sum(last) / len(last)))
                out.append((r, max(means, default=None)))
        return out

    units = plain.judged(scores(rows["test"]), unit, fleet, plain.thresholds(scores(healthy), fleet))
    want = {(u,): (*row, int(labels[u] <= 30)) for u, row in units.items() if u in labels}
    got = conditions.condition_aware_evaluation(spark, folder)
    plain.assert_rows(keyed(got.select("unit", "fd_id", "score", "threshold", "prediction", "label"), 1), want)
