"""The network kernels against direct loops over their defining formulas, gradients against
finite differences, training progress, and Spark window scoring against a brute-force run."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearwatch.operators import vae


def conv_loops(a, b, inp):
    o_n, i_n, _ = a.shape
    n, _, w = inp.shape
    out = np.zeros((n, o_n, w))
    for s in range(n):
        for o in range(o_n):
            for t in range(w):
                acc = b[o]
                for i in range(i_n):
                    for k in range(3):
                        tt = t + k - 1
                        if 0 <= tt < w:
                            acc += a[o, i, k] * inp[s, i, tt]
                out[s, o, t] = acc
    return out


def forward_loops(p, x):
    xt = np.transpose(x, (0, 2, 1))
    h1 = np.maximum(conv_loops(p["encoder.conv.0.weight"], p["encoder.conv.0.bias"], xt), 0)
    h2 = np.maximum(conv_loops(p["encoder.conv.2.weight"], p["encoder.conv.2.bias"], h1), 0)
    g = h2.mean(axis=2)
    mu = np.array([[sum(p["encoder.mu_head.weight"][j, c] * g[s, c] for c in range(64)) + p["encoder.mu_head.bias"][j]
                    for j in range(mu_dim)] for s in range(len(x))]) if (mu_dim := p["encoder.mu_head.bias"].shape[0]) else None
    w = x.shape[1]
    a = mu @ p["decoder.fc.weight"].T + p["decoder.fc.bias"]
    c = np.zeros((len(x), 64, w))
    for s in range(len(x)):
        for ch in range(64):
            for t in range(w):
                c[s, ch, t] = a[s, ch * w + t]
    r1 = np.maximum(conv_loops(p["decoder.deconv.0.weight"], p["decoder.deconv.0.bias"], c), 0)
    r2 = conv_loops(p["decoder.deconv.2.weight"], p["decoder.deconv.2.bias"], r1)
    return mu, np.transpose(r2, (0, 2, 1))


def test_kernels_match_formulas():
    f, l, w = 3, 2, 5
    p = vae.init_weights(f, l, w, 1)
    x = np.random.default_rng(2).standard_normal((3, w, f))
    mu_ref, recon_ref = forward_loops(p, x)
    recon, mu, _ = vae.forward(p, x, None)
    assert np.allclose(mu, mu_ref) and np.allclose(recon, recon_ref)


def test_gradients_match_finite_differences():
    f, l, w = 3, 2, 5
    p = vae.init_weights(f, l, w, 0)
    rng = np.random.default_rng(1)
    x, eps = rng.standard_normal((4, w, f)), rng.standard_normal((4, l))
    _, g = vae.loss_and_grads(p, x, eps)
    for k in p:
        idx = tuple(int(rng.integers(0, s)) for s in p[k].shape)
        old, h = p[k][idx], 1e-6
        p[k][idx] = old + h
        lp, _ = vae.loss_and_grads(p, x, eps)
        p[k][idx] = old - h
        lm, _ = vae.loss_and_grads(p, x, eps)
        p[k][idx] = old
        num = (lp - lm) / (2 * h)
        assert abs(num - g[k][idx]) <= 1e-5 * max(1.0, abs(num)), k


def test_gradients_of_a_large_batch_are_taken_in_blocks(monkeypatch):
    sizes, forward, rng = [], vae.forward, np.random.default_rng(3)
    monkeypatch.setattr(vae, "forward", lambda p, x, *rest: sizes.append(len(x)) or forward(p, x, *rest))
    p, x, eps = vae.init_weights(3, 2, 6, 0), rng.standard_normal((40, 6, 3)), rng.standard_normal((40, 2))
    loss, grads = vae.loss_and_grads(p, x, eps)
    assert sizes == [16, 16, 8]
    monkeypatch.setattr(vae, "BLOCK", 40)
    whole, expected = vae.loss_and_grads(p, x, eps)
    assert np.isclose(loss, whole) and all(np.allclose(grads[k], expected[k]) for k in expected)


def test_decoder_layers_without_activation_between_them_are_merged_once_a_batch(monkeypatch):
    merged, kernel, rng = [], getattr(vae, "latent_maps", None), np.random.default_rng(6)
    monkeypatch.setattr(vae, "latent_maps", lambda p, w: merged.append(w) or kernel(p, w), raising=False)
    p, x, eps = vae.init_weights(3, 2, 6, 0), rng.standard_normal((40, 6, 3)), rng.standard_normal((40, 2))
    vae.loss_and_grads(p, x, eps)
    assert merged == [6]
    layer = (eps @ p["decoder.fc.weight"].T + p["decoder.fc.bias"]).reshape(40, 64, 6).transpose(0, 2, 1)
    r1 = np.maximum(vae.conv(p["decoder.deconv.0.weight"], p["decoder.deconv.0.bias"], layer), 0)
    expected = vae.conv(p["decoder.deconv.2.weight"], p["decoder.deconv.2.bias"], r1)
    assert np.allclose(vae.decode(p, eps, 6), expected, rtol=1e-12, atol=1e-12)


def test_training_lowers_loss():
    f, l, w = 4, 2, 6
    p = vae.init_weights(f, l, w, 0)
    rng = np.random.default_rng(0)
    base = np.sin(np.linspace(0, 3, w))[None, :, None] * np.ones((64, 1, f))
    x = base + 0.05 * rng.standard_normal((64, w, f))
    opt = vae.Adam(p)
    first = None
    for epoch in range(60):
        loss, g = vae.loss_and_grads(p, x, vae.window_noise(np.stack([np.full(64, epoch), np.arange(64)], axis=1), l))
        opt.step(p, g)
        first = loss if first is None else first
    assert loss < 0.5 * first


def test_noise_is_a_function_of_the_key():
    keys = np.array([[101, 7, 30], [101, 7, 31]])
    a = vae.window_noise(keys, 4, 0)
    b = vae.window_noise(keys[::-1], 4, 0)
    assert np.array_equal(a, b[::-1]) and not np.array_equal(a[0], a[1])


@pytest.mark.parametrize("detector_id", [104, 103])
def test_window_errors_match_brute_force(spark, data_root, detector_id):
    from wearwatch.plans import reconstruction
    from wearwatch.plans.workspace import Workspace

    d = os.path.join(data_root, "sf0.001")
    ws = Workspace.of(spark, d)
    det = [x for x in reconstruction.saved_model(ws).detectors if x.detector_id == detector_id][0]
    got = {(r["unit"], r["end_cycle"]): r["error"] for r in reconstruction.mean_latent_window_errors(spark, d)
           .where(F.col("detector_id") == detector_id).collect()}
    rows = ws.test.where(F.col("fd_id") == det.fd_id).orderBy("unit", "cycle").collect()
    w = det.window_size
    expected = {}
    units = sorted({r["unit"] for r in rows})
    for u in units:
        ur = [r for r in rows if r["unit"] == u]
        feats = []
        prev = None
        for r in ur:
            raw = [r[s] for s in det.sensors]
            d_ = [0.0 if (prev is None or a is None or b is None) else a - b for a, b in zip(raw, prev or raw)]
            vals = raw + (d_ if det.use_delta else [])
            feats.append([np.nan if v is None else (v - det.mean[f]) / (det.std[f] + 1e-8)
                          for v, f in zip(vals, det.features)])
            prev = raw
        arr = np.array(feats, dtype=float)
        for e in range(w - 1, len(ur)):
            win = arr[e - w + 1:e + 1][None]
            if np.isnan(win).any():
                expected[(u, ur[e]["cycle"])] = None
            else:
                recon, _, _ = vae.forward(det.weights, win, None)
                expected[(u, ur[e]["cycle"])] = float(((win - recon) ** 2).mean())
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) <= 1e-9 * max(1.0, abs(v))


def test_encoding_handles_units_without_complete_windows(spark, data_root):
    from wearwatch.plans import reconstruction

    # the odd tables hold short units and missing cells, so some groups yield no window at all
    d = os.path.join(data_root, "odd")
    got = reconstruction.encode_windows(spark, d).collect()
    assert got
    for r in got:
        assert (r["mu"] is None) == (r["log_var"] is None)
        assert r["mu"] is None or len(r["mu"]) == len(r["log_var"]) > 0
