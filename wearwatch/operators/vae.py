"""The convolutional variational autoencoder as batched NumPy kernels.

Each kernel works on a batch of windows ``x[N, W, F]`` (time-major, as stored). Convolutions
are cross-correlations with kernel 3, stride 1 and one zero of padding at each end of the
window, written as one matrix product: a row holds the three steps around a position, a column
one output channel.

Encoder: conv(F->32), ReLU, conv(32->64), ReLU, mean over time, two linear heads giving ``mu``
and ``log_var`` (L each). Decoder: linear L -> 64W (no activation) read as 64 channels by W
steps, conv(64->32), ReLU, conv(32->F). Nothing lies between the linear layer and the convolution after
it, so both are applied as one linear map, which is taken once for all windows. The forward pass clamps ``log_var`` to [-4, 4] and
samples ``z = mu + exp(log_var / 2) * eps``; ``eps`` is a pure function of the window's key so
that retried or repartitioned tasks draw the same noise.

These kernels run inside Spark tasks (``applyInPandas``) on the windows of one unit segment.
"""

from __future__ import annotations

import numpy as np

TENSOR_NAMES = [
    "encoder.conv.0.weight", "encoder.conv.0.bias", "encoder.conv.2.weight", "encoder.conv.2.bias",
    "encoder.mu_head.weight", "encoder.mu_head.bias", "encoder.log_var_head.weight", "encoder.log_var_head.bias",
    "decoder.fc.weight", "decoder.fc.bias", "decoder.deconv.0.weight", "decoder.deconv.0.bias",
    "decoder.deconv.2.weight", "decoder.deconv.2.bias",
]
LOG_VAR_CLAMP = 4.0
BLOCK = 16  # windows whose gradients are taken at once, so that what lies between stays in the processor's cache
NOISE_SEED = 42


def shapes(f: int, l: int, w: int) -> dict[str, tuple[int, ...]]:
    return {
        "encoder.conv.0.weight": (32, f, 3), "encoder.conv.0.bias": (32,),
        "encoder.conv.2.weight": (64, 32, 3), "encoder.conv.2.bias": (64,),
        "encoder.mu_head.weight": (l, 64), "encoder.mu_head.bias": (l,),
        "encoder.log_var_head.weight": (l, 64), "encoder.log_var_head.bias": (l,),
        "decoder.fc.weight": (64 * w, l), "decoder.fc.bias": (64 * w,),
        "decoder.deconv.0.weight": (32, 64, 3), "decoder.deconv.0.bias": (32,),
        "decoder.deconv.2.weight": (f, 32, 3), "decoder.deconv.2.bias": (f,),
    }


def init_weights(f: int, l: int, w: int, seed: int) -> dict[str, np.ndarray]:
    """Uniform in +-1/sqrt(fan_in) for weights and biases, fan_in = inputs times kernel."""
    rng = np.random.default_rng(seed)
    out = {}
    for name, shp in shapes(f, l, w).items():
        layer = name.rsplit(".", 1)[0]
        wshape = shapes(f, l, w)[layer + ".weight"]
        fan_in = int(np.prod(wshape[1:]))
        bound = 1.0 / np.sqrt(fan_in)
        out[name] = rng.uniform(-bound, bound, size=shp)
    return out


def _taps(x: np.ndarray) -> np.ndarray:
    """[N, W, I] -> [N * W, 3 * I]: the steps before, at and after each position, zero outside the window."""
    n, w, i = x.shape
    out = np.empty((n, w, 3 * i), dtype=x.dtype)
    out[:, 0, :i] = out[:, -1, 2 * i:] = 0
    out[:, 1:, :i] = x[:, :-1]
    out[:, :, i:2 * i] = x
    out[:, :-1, 2 * i:] = x[:, 1:]
    return out.reshape(n * w, 3 * i)


def conv(a: np.ndarray, b: np.ndarray | float, x: np.ndarray, taps: np.ndarray | None = None) -> np.ndarray:
    """out[n, t, o] = b[o] + sum_i,k a[o, i, k] * x[n, t + k - 1, i]."""
    out = (_taps(x) if taps is None else taps) @ a.transpose(2, 1, 0).reshape(-1, len(a))
    out += b
    return out.reshape(*x.shape[:2], len(a))


def conv_backward(a: np.ndarray, taps: np.ndarray, dout: np.ndarray, need_input: bool = True):
    """Gradients of the weights, the bias and, if needed, the input whose ``taps`` the forward pass used."""
    flat = dout.reshape(-1, len(a))
    da = (flat.T @ taps).reshape(len(a), 3, -1).transpose(0, 2, 1)
    dx = conv(a.transpose(1, 0, 2)[:, :, ::-1], 0.0, dout) if need_input else None
    return da, flat.sum(axis=0), dx


def encode(p: dict[str, np.ndarray], x: np.ndarray, cache: dict | None = None):
    """Latent mean and (unclamped) log-variance of windows ``x[N, W, F]``."""
    taps1 = _taps(x)
    h1 = conv(p["encoder.conv.0.weight"], p["encoder.conv.0.bias"], x, taps1)
    np.maximum(h1, 0, out=h1)
    taps2 = _taps(h1)
    h2 = conv(p["encoder.conv.2.weight"], p["encoder.conv.2.bias"], h1, taps2)
    np.maximum(h2, 0, out=h2)
    g = h2.mean(axis=1)
    mu = g @ p["encoder.mu_head.weight"].T + p["encoder.mu_head.bias"]
    lv = g @ p["encoder.log_var_head.weight"].T + p["encoder.log_var_head.bias"]
    if cache is not None:
        cache.update(taps1=taps1, h1=h1, taps2=taps2, h2=h2, g=g)
    return mu, lv


def latent_maps(p: dict[str, np.ndarray], w: int) -> tuple[np.ndarray, np.ndarray]:
    """What each latent, and last the biases, add to the decoder's first convolution: ``[L + 1, W * 32]``,
    after the taps it was taken from."""
    fc = np.vstack([p["decoder.fc.weight"].T, p["decoder.fc.bias"]])
    # the layer's outputs are channel by channel; the convolutions want them step by step
    taps = _taps(fc.reshape(len(fc), 64, w).transpose(0, 2, 1))
    maps = (taps @ p["decoder.deconv.0.weight"].transpose(2, 1, 0).reshape(-1, 32)).reshape(len(fc), w, 32)
    maps[-1] += p["decoder.deconv.0.bias"]
    return taps, maps.reshape(len(fc), w * 32)


def decode(p: dict[str, np.ndarray], z: np.ndarray, w: int, cache: dict | None = None) -> np.ndarray:
    """Reconstructed windows ``[N, W, F]`` from latents ``z[N, L]``."""
    maps = cache["maps"] if cache else latent_maps(p, w)[1]
    r1 = z @ maps[:-1]
    r1 += maps[-1]
    np.maximum(r1, 0, out=r1)
    r1 = r1.reshape(len(z), w, 32)
    taps4 = _taps(r1)
    r2 = conv(p["decoder.deconv.2.weight"], p["decoder.deconv.2.bias"], r1, taps4)
    if cache is not None:
        cache.update(z=z, r1=r1, taps4=taps4)
    return r2


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_noise(keys: np.ndarray, latent: int, seed: int = NOISE_SEED) -> np.ndarray:
    """Standard normal ``eps[N, L]``; row i depends only on the seed and on keys[i], whole numbers
    such as (unit, end_cycle). Anyone can recompute it: the key is hashed part by part, two further
    hashes per latent give uniform draws of 53 bits, and those become normal ones (Box-Muller)."""
    state = _mixed(np.full(len(keys), seed, np.uint64))
    for part in np.asarray(keys, np.int64).T:
        state = _mixed(state + part.astype(np.uint64))
    draws = _mixed(state[:, None] + np.arange(2 * latent, dtype=np.uint64)) >> np.uint64(11)
    p, q = draws[:, 0::2].astype(float), draws[:, 1::2].astype(float)
    return np.sqrt(-2 * np.log((p + 1) / 2.0 ** 53)) * np.cos(2 * np.pi * q / 2.0 ** 53)


def forward(p: dict[str, np.ndarray], x: np.ndarray, eps: np.ndarray | None, cache: dict | None = None):
    """(recon, mu, clamped log_var). ``eps`` None decodes the latent mean without sampling."""
    mu, lv = encode(p, x, cache)
    lvc = np.clip(lv, -LOG_VAR_CLAMP, LOG_VAR_CLAMP)
    z = mu if eps is None else mu + np.exp(0.5 * lvc) * eps
    recon = decode(p, z, x.shape[1], cache)
    if cache is not None:
        cache.update(mu=mu, lv=lv, lvc=lvc, eps=eps)
    return recon, mu, lvc


def window_errors(x: np.ndarray, recon: np.ndarray) -> np.ndarray:
    """Mean squared error over each window's W * F cells."""
    return ((x - recon) ** 2).mean(axis=(1, 2))


def kl_terms(mu: np.ndarray, lvc: np.ndarray) -> np.ndarray:
    """Per window: -0.5 * mean over latents of (1 + log_var - mu^2 - exp(log_var))."""
    return -0.5 * (1 + lvc - mu ** 2 - np.exp(lvc)).mean(axis=1)


def loss_and_grads(p: dict[str, np.ndarray], x: np.ndarray, eps: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Batch loss mean((x - recon)^2) - 0.5 * mean(1 + log_var - mu^2 - exp(log_var)) and its
    gradient with respect to every tensor."""
    taps, maps = latent_maps(p, x.shape[1])
    loss, total = 0.0, {}
    for i in range(0, len(x), BLOCK):
        share = len(x[i:i + BLOCK]) / len(x)
        part, grads = _block_loss_and_grads(p, x[i:i + BLOCK], eps[i:i + BLOCK], maps)
        loss += share * part
        for k, g in grads.items():
            g *= share
            total[k] = g if i == 0 else np.add(total[k], g, out=total[k])
    dmaps = total.pop("maps").reshape(len(maps), -1, 32)
    total["decoder.deconv.0.weight"], _, dfc = conv_backward(p["decoder.deconv.0.weight"], taps, dmaps)
    total["decoder.deconv.0.bias"] = dmaps[-1].sum(axis=0)
    dfc = dfc.transpose(0, 2, 1).reshape(len(maps), -1)
    total["decoder.fc.weight"], total["decoder.fc.bias"] = dfc[:-1].T, dfc[-1]
    return loss, total


def _block_loss_and_grads(p: dict[str, np.ndarray], x: np.ndarray, eps: np.ndarray,
                          maps: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """The gradients of the decoder's first two layers are left as that of their ``maps``."""
    cache: dict = {"maps": maps}
    recon, mu, lvc = forward(p, x, eps, cache)
    n, w, f = x.shape
    latent = mu.shape[1]
    loss = float(((x - recon) ** 2).mean() - 0.5 * (1 + lvc - mu ** 2 - np.exp(lvc)).mean())
    g: dict[str, np.ndarray] = {}
    dr2 = 2.0 * (recon - x) / (n * w * f)
    g["decoder.deconv.2.weight"], g["decoder.deconv.2.bias"], dr1 = conv_backward(
        p["decoder.deconv.2.weight"], cache["taps4"], dr2)
    dr1 *= cache["r1"] > 0
    dr1 = dr1.reshape(n, w * 32)
    g["maps"] = np.vstack([cache["z"].T @ dr1, dr1.sum(axis=0)])
    dz = dr1 @ maps[:-1].T
    nl = n * latent
    dmu = dz + mu / nl
    std = np.exp(0.5 * lvc)
    dlvc = dz * eps * 0.5 * std - 0.5 * (1 - np.exp(lvc)) / nl
    lv = cache["lv"]
    dlv = dlvc * ((lv >= -LOG_VAR_CLAMP) & (lv <= LOG_VAR_CLAMP))
    gg = cache["g"]
    g["encoder.mu_head.weight"], g["encoder.mu_head.bias"] = dmu.T @ gg, dmu.sum(axis=0)
    g["encoder.log_var_head.weight"], g["encoder.log_var_head.bias"] = dlv.T @ gg, dlv.sum(axis=0)
    dg = dmu @ p["encoder.mu_head.weight"] + dlv @ p["encoder.log_var_head.weight"]
    dh2 = (dg[:, None, :] / w) * (cache["h2"] > 0)
    g["encoder.conv.2.weight"], g["encoder.conv.2.bias"], dh1 = conv_backward(
        p["encoder.conv.2.weight"], cache["taps2"], dh2)
    dh1 *= cache["h1"] > 0
    g["encoder.conv.0.weight"], g["encoder.conv.0.bias"], _ = conv_backward(
        p["encoder.conv.0.weight"], cache["taps1"], dh1, need_input=False)
    return loss, g


class Adam:
    """Adam with betas (0.9, 0.999), epsilon 1e-8, no weight decay, and global-norm clipping
    (gradients scaled by min(1, max_norm / (norm + 1e-6)) before each step)."""

    def __init__(self, params: dict[str, np.ndarray], lr: float = 1e-3, max_grad_norm: float = 1.0,
                 state: dict | None = None):
        self.lr, self.max_grad_norm = lr, max_grad_norm
        self.b1, self.b2, self.eps = 0.9, 0.999, 1e-8
        if state is None:
            state = {"t": 0, "m": {k: np.zeros_like(v) for k, v in params.items()},
                     "v": {k: np.zeros_like(v) for k, v in params.items()}}
        self.state = state

    def step(self, params: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        norm = float(np.sqrt(sum(float((g ** 2).sum()) for g in grads.values())))
        scale = min(1.0, self.max_grad_norm / (norm + 1e-6))
        st = self.state
        st["t"] += 1
        t = st["t"]
        for k, g in grads.items():
            g = g * scale
            st["m"][k] = self.b1 * st["m"][k] + (1 - self.b1) * g
            st["v"][k] = self.b2 * st["v"][k] + (1 - self.b2) * g * g
            mhat = st["m"][k] / (1 - self.b1 ** t)
            vhat = st["v"][k] / (1 - self.b2 ** t)
            params[k] -= self.lr * mhat / (np.sqrt(vhat) + self.eps)


def flatten(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in TENSOR_NAMES])


def unflatten(vec: np.ndarray, f: int, l: int, w: int) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for k in TENSOR_NAMES:
        shp = shapes(f, l, w)[k]
        n = int(np.prod(shp))
        out[k] = np.array(vec[i:i + n], dtype=np.float64).reshape(shp)
        i += n
    return out
