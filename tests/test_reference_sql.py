"""Every job with reference SQL returns the same rows as the SQL run by DuckDB."""

import os

import pytest

from tests.oracle import compare
from wearwatch.plans import detection, features, landing, quality, reference_sql, sweeps, training

JOBS = {
    name[:-4].lower(): getattr(reference_sql, name)
    for name in dir(reference_sql) if name.endswith("_SQL")
}
MODULES = (features, detection, quality, sweeps, landing, training)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    ok, msg = compare(job(name)(spark, d), JOBS[name], d)
    assert ok, msg
