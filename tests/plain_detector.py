"""The rolling Gaussian detector in plain Python over lists of rows, as a yardstick for the Spark jobs."""

import math
from collections import defaultdict

import numpy as np

from wearwatch.schema import SENSORS


def moments(values):
    """(mean, sample variance); exact for equal values, None where undefined."""
    v = [x for x in values if x is not None]
    if not v:
        return None, None
    if min(v) == max(v):
        return v[0], 0.0 if len(v) > 1 else None
    return float(np.mean(v)), float(np.var(v, ddof=1))


def fit(train, healthy, group):
    """{group: {sensor: (mean, deviation)}} over healthy rows, without the sensors flat in training."""
    def split(rows):
        out = defaultdict(list)
        for r in rows:
            out[group(r)].append(r)
        return out

    healthy, stats = split(healthy), {}
    for g, rows in split(train).items():
        stats[g] = {}
        for s in SENSORS:
            spread = moments([r[s] for r in rows])[1]
            if spread is None or spread >= 1e-4:
                mean, var = moments([r[s] for r in healthy.get(g, ())])
                stats[g][s] = (mean, None if var is None else math.sqrt(var))
    return stats


def z_score(x, mean, std):
    if x is None or mean is None or std is None:
        return None
    if std == 0:
        return None if x == mean else math.copysign(math.inf, x - mean)
    return (x - mean) / std


def series_of(rows, series):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["cycle"]):
        out[series(r)].append(r)
    return out


def healthy_of(train, series):
    return [r for rows in series_of(train, series).values() for r in rows if r["cycle"] <= rows[-1]["cycle"] - 30]


def mean(values):
    v = [x for x in values if x is not None]
    return None if not v else v[0] if min(v) == max(v) else sum(v) / len(v)


def terms(rows, series, group, stats):
    """(row, {sensor: absolute z-score}) of every row, smoothed over five rows of its series."""
    out = []
    for own in series_of(rows, series).values():
        for i, r in enumerate(own):
            z = {s: z_score(mean([p[s] for p in own[max(0, i - 4):i + 1]]), *ms) for s, ms in stats.get(group(r), {}).items()}
            out.append((r, {s: abs(x) for s, x in z.items() if x is not None}))
    return out


def largest(found, without=None):
    return [(r, max((x for s, x in z.items() if s != without), default=None)) for r, z in found]


def scores(rows, series, group, stats):
    return largest(terms(rows, series, group, stats))


def percentile(values, p=99):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    h = (len(v) - 1) * p / 100
    low, high = v[math.floor(h)], v[math.ceil(h)]
    return low if low == high else low + (h - math.floor(h)) * (high - low)


def thresholds(scored, group):
    out = defaultdict(list)
    for r, s in scored:
        out[group(r)].append(s)
    return {g: percentile(v) for g, v in out.items()}


def judged(scored, series, group, limits):
    """{series: (group of its last row, worst score, threshold, prediction)}"""
    out = {}
    for key in {series(r) for r, _ in scored}:
        own = [(r, s) for r, s in scored if series(r) == key]
        g = group(max(own, key=lambda x: x[0]["cycle"])[0])
        worst = max((s for _, s in own if s is not None), default=None)
        limit = limits.get(g)
        out[key] = (g, worst, limit, int(None not in (worst, limit) and worst > limit))
    return out


def same(a, b):
    """Equal rows, numbers to nine digits."""
    return len(a) == len(b) and all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
                                    for x, y in zip(a, b))


def assert_rows(got, want):
    """Compare {key: row} tables."""
    assert got.keys() == want.keys() and got
    wrong = {k: (got[k], want[k]) for k in want if not same(got[k], want[k])}
    assert not wrong, dict(list(wrong.items())[:3])
