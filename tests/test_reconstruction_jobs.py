"""Jobs of saved reconstruction detectors agree with each other and repeat their results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearwatch.operators import vae
from wearwatch.operators.reconstruction import ReconstructionModel
from wearwatch.operators.vae import window_noise
from wearwatch.plans import landing, reconstruction
from wearwatch.plans.workspace import Workspace
from wearwatch.schema import SENSORS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def errors(spark, folder):
    return reconstruction.window_errors(spark, folder).toPandas()


def test_noise_is_normal_and_keyed():
    keys = np.array([(d, u, c) for d in (1, 2) for u in range(50) for c in range(100)])
    noise = window_noise(keys, 8, seed=3)
    assert abs(noise.mean()) < 0.02 and abs(noise.std() - 1) < 0.02
    assert np.abs(np.corrcoef(noise.T) - np.eye(8)).max() < 0.05
    assert np.array_equal(window_noise(keys[::-1], 8, seed=3), noise[::-1])
    assert len(np.unique(noise)) == noise.size
    assert not np.any(window_noise(keys, 8, seed=4) == noise)
    assert window_noise(keys[:0], 8, seed=3).shape == (0, 8)


def test_noise_equals_whole_number_arithmetic():
    """The rule written out with Python's unbounded integers."""
    def mix(a):
        a = (a + 0x9E3779B97F4A7C15) % 2**64
        a = (a ^ (a >> 30)) * 0xBF58476D1CE4E5B9 % 2**64
        a = (a ^ (a >> 27)) * 0x94D049BB133111EB % 2**64
        return a ^ (a >> 31)

    keys = [(7, 30), (7, 31), (0, 0), (123456789012, 5000)]
    noise = window_noise(np.array(keys), 5)
    assert round(noise[0, 0], 6) == 0.513909
    for (unit, end), row in zip(keys, noise):
        k = mix((mix((mix(42) + unit) % 2**64) + end) % 2**64)
        for j, e in enumerate(row):
            p, q = mix((k + 2 * j) % 2**64) >> 11, mix((k + 2 * j + 1) % 2**64) >> 11
            assert math.isclose(e, math.sqrt(-2 * math.log((p + 1) / 2**53)) * math.cos(2 * math.pi * q / 2**53), abs_tol=1e-12)


def test_features_follow_the_unit_through_fleets(spark, data_root):
    """Changes come from the unit's previous test reading, also where that one names another fleet."""
    folder = f"{data_root}/odd"
    ws = Workspace.of(spark, folder)
    dets = {d.detector_id: d for d in reconstruction.saved_model(ws).detectors}
    units, want = {}, {}
    for r in ws.test.collect():
        units.setdefault(r.unit, []).append(r)
    assert any(len({r.fd_id for r in rows}) > 1 for rows in units.values())
    for rows in units.values():
        rows.sort(key=lambda r: r.cycle)
        for before, r in zip([None, *rows], rows):
            for d in dets.values():
                if d.fd_id == r.fd_id:
                    for f in d.features:
                        x = r[f] if not f.startswith("d_") else (
                            0.0 if before is None or None in (r[f[2:]], before[f[2:]]) else r[f[2:]] - before[f[2:]])
                        want[d.detector_id, r.unit, r.cycle, f] = None if x is None else (x - d.mean[f]) / (d.std[f] + 1e-8)
    got = {tuple(r)[:4]: r.value for r in reconstruction.standardize_guarded(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == v or math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9) for k, v in want.items())


def test_sampled_errors_use_the_fixed_noise(spark, folder):
    """Errors recomputed from latents and the noise of each window; the other jobs follow from these rows."""
    ws = Workspace.of(spark, folder)
    rows = reconstruction.sampled_window_errors(spark, folder).toPandas()
    assert set(rows["split"]) == {"test", "train"} and not rows.duplicated(["detector_id", "split", "unit", "end_cycle"]).any()
    det = reconstruction.saved_model(ws).detectors[0]
    one = ReconstructionModel([det])
    coded = one.windows(ws.test, "encode").where("mu IS NOT NULL").orderBy("unit", "end_cycle").limit(40).toPandas()
    x = {(r.unit, r.end_cycle): r for r in rows[(rows.detector_id == det.detector_id) & (rows.split == "test")].itertuples()}
    features = {(r.unit, r.cycle): r.x for r in one.features(ws.test, 0).collect()}
    for r in coded.itertuples():
        noise = window_noise(np.array([[r.unit, r.end_cycle]]), det.latent_dim)[0]
        z = np.array(r.mu) + np.exp(np.clip(r.log_var, -4, 4) / 2) * noise
        cycles = sorted(c for u, c in features if u == r.unit and r.start_cycle <= c <= r.end_cycle)
        window = np.array([features[r.unit, c] for c in cycles], float)
        error = ((window - vae.decode(det.weights, z[None], det.window_size)[0]) ** 2).mean()
        assert math.isclose(error, x[r.unit, r.end_cycle].error, rel_tol=1e-9)
    thresholds = reconstruction.calibrate_vae_detector(spark, folder).toPandas().set_index("detector_id")
    for k, errors in rows[(rows.split == "train")].groupby("detector_id")["error"]:
        errors = errors.dropna().astype(float)
        assert thresholds.loc[k, "windows"] == len(errors)
        assert not len(errors) or math.isclose(thresholds.loc[k, "threshold"], np.percentile(errors, 99), rel_tol=1e-9)


def test_causes_add_up_to_the_unit_score(spark, folder):
    causes = reconstruction.reconstruction_error_causes(spark, folder).toPandas()
    units = reconstruction.mean_latent_unit_scores(spark, folder).toPandas().dropna(subset="score").set_index(["detector_id", "unit"])
    errors = reconstruction.mean_latent_window_errors(spark, folder).toPandas().dropna(subset="error")
    features = {d.detector_id: d.features for d in reconstruction.saved_model(Workspace.of(spark, folder)).detectors}
    groups = causes.groupby(["detector_id", "unit"])
    assert len(groups) == len(units) > 0
    for key, rows in groups:
        assert list(rows["feature"]) == features[key[0]] and set(rows["is_anomaly"]) == {units.loc[key, "is_anomaly"]}
        assert math.isclose(rows["error"].mean(), units.loc[key, "score"], rel_tol=1e-9)
        own = errors[(errors.detector_id == key[0]) & (errors.unit == key[1])]
        assert rows["end_cycle"].iloc[0] == own[own.error == own.error.max()].end_cycle.min()


def test_a_model_scores_any_table(spark, folder):
    """A made-up frame with other columns; thresholds calibrated on the frame itself."""
    ws = Workspace.of(spark, folder)
    model = ReconstructionModel([d for d in reconstruction.saved_model(ws).detectors if d.fd_id in (2, 4)])
    frame = ws.test.where("cycle > 3").select("fd_id", "unit", "cycle", *SENSORS, F.lit("clash").alias("x"))
    scored = model.calibrate(frame, 50.0).score_units(frame).toPandas()
    assert 0 < scored["is_anomaly"].sum() < len(scored)
    with pytest.raises(ValueError):
        model.calibrate(frame.where("cycle < 5"))


def test_saved_detectors_read_back_unchanged(spark, folder):
    want = spark.read.parquet(f"{folder}/detector_weights.parquet").select("detector_id", "name", "shape", "values")
    got = reconstruction.save_detector(spark, folder)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_unit_score_is_the_worst_window_error(spark, folder, errors):
    got = reconstruction.vae_unit_scores(spark, folder).toPandas().set_index(["detector_id", "unit"])
    want = errors.groupby(["detector_id", "unit"])["error"].max()
    assert len(got) == len(want) > 0
    assert np.allclose(got["score"].astype(float), want.reindex(got.index).astype(float), equal_nan=True)
    assert (got["is_anomaly"] == (got["score"].astype(float) > got["threshold"])).all()


def test_reconstructions_have_the_shape_of_their_windows(spark, folder, errors):
    rows = reconstruction.reconstruct_windows(spark, folder)
    even = F.forall("recon", lambda r: F.size(r) == F.size(F.col("recon")[0]))
    found = rows.where("recon IS NOT NULL").select(F.size("mu") == F.size("log_var"), even).distinct()
    assert rows.count() == len(errors)
    assert [tuple(r) for r in found.collect()] == [(True, True)]


def test_every_valid_detector_is_evaluated(spark, folder):
    report = reconstruction.vae_evaluation(spark, folder).toPandas()
    valid = reconstruction.load_detector(spark, folder).where("valid").toPandas()
    assert set(report["detector_id"]) == set(valid["detector_id"])
    assert report.groupby("detector_id").size().nunique() == 1


def test_parsed_telemetry_is_written_by_fleet_and_split(spark, folder):
    rows = landing.read_telemetry(spark, folder)
    assert all("/fd_id=" in f and "/split=" in f for f in rows.inputFiles())
    assert rows.count() > 0
