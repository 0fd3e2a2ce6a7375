"""Training the reconstruction detector across a cluster.

Windows of healthy training readings are standardised with the fleet statistics and hashed
into a fixed number of shards per fleet, which are laid out once (one partition each) and cut
from their lineage. Each epoch is one Spark job: every shard runs clipped mini-batch Adam from
the current parameters and optimiser state over its windows in a seeded order, and the driver
averages the shard results weighted by shard size (local updates with periodic averaging).
With one shard this is plain sequential mini-batch training. Spark sorts each shard, on disk where
needed, and the learner reads it one mini-batch at a time, so its memory doesn't grow with the fleet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearwatch.functions import signed_ratio
from wearwatch.functions.shipping import ship_package_by_value
from wearwatch.operators import vae
from wearwatch.operators.features import FLEET, add_deltas, feature_moments
from wearwatch.operators.lineage import cut_lineage, cut_lineage_in_place
from wearwatch.operators.reconstruction import ReconstructionModel
from wearwatch.operators.series import with_frames
from wearwatch.plans.features import kept_map
from wearwatch.plans.workspace import Workspace
from wearwatch.schema import delta_name, sensor_number
from wearwatch.sources import detectors as store
from wearwatch.sources.readings import SEGMENT_CYCLES

WINDOW = 30
SEED = 42
EPOCHS = 50
BATCH_SIZE = 64
SENT_ROWS = 4_000_000  # rows of shuffled batches that one task sends on
SORTED_ROWS = 1_000_000  # and that one task sorts, in about 100 MB


@dataclass
class TrainConfig:
    latent_dim: int = 16
    window_size: int = WINDOW
    epochs: int = EPOCHS
    batch_size: int = BATCH_SIZE
    lr: float = 1e-3
    seed: int = SEED
    max_grad_norm: float = 1.0
    shards: int = 4  # parallel learners per fleet, averaged after every epoch; raise it for larger fleets
    use_delta_features: bool = True


def fleet_features(ws: Workspace, use_delta: bool = True) -> tuple[dict[int, list[str]], dict, dict]:
    """Per fleet: feature names (kept sensors, then their deltas) and their healthy statistics."""
    kept = kept_map(ws)
    sensors = sorted({s for v in kept.values() for s in v}, key=sensor_number)
    h = add_deltas(ws.healthy(30).select(FLEET, "unit", "cycle", *sensors), sensors, ws.layout)
    feats = sensors + [delta_name(s) for s in sensors]
    mean: dict[int, dict[str, float]] = {}
    std: dict[int, dict[str, float]] = {}
    for r in feature_moments(h, feats).collect():
        mean.setdefault(r[FLEET], {})[r["feature"]] = r["mean"]
        std.setdefault(r[FLEET], {})[r["feature"]] = r["std"]
    names = {k: v + ([delta_name(s) for s in v] if use_delta else []) for k, v in kept.items()}
    return names, mean, std


def _literal(v: float | None) -> F.Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def training_windows(ws: Workspace, window: int = WINDOW, use_delta: bool = True) -> tuple[DataFrame, dict, dict, dict]:
    """Standardised healthy windows of every fleet (no epsilon; windows with a NULL cell are
    left out), plus the per-fleet feature names and statistics used."""
    names, mean, std = fleet_features(ws, use_delta)
    sensors = sorted({s for v in names.values() for s in v if not s.startswith("d_")}, key=sensor_number)
    h = add_deltas(ws.healthy(30).select(FLEET, "unit", "cycle", *sensors), sensors, ws.layout)
    # each fleet's branch standardises with its own statistics as literals, so every feature is
    # one subtraction and division (no per-row map lookups, and the projection stays small
    # enough for whole-stage code generation)
    vec = None
    for k, fs in names.items():
        z = [signed_ratio(F.col(f) - _literal(mean.get(k, {}).get(f)), _literal(std.get(k, {}).get(f))) for f in fs]
        arr = F.array(*z) if fs else F.array().cast("array<double>")
        vec = F.when(F.col(FLEET) == k, arr) if vec is None else vec.when(F.col(FLEET) == k, arr)
    rows = h.select(FLEET, "unit", "cycle", vec.alias("_x"))
    w = ws.layout.window(-(window - 1), 0)
    out = with_frames(rows, {"start_cycle": F.first("cycle").over(w), "window": F.collect_list("_x").over(w)},
                      lookback=window - 1, layout=ws.layout)
    out = out.where(F.size("window") == window).where(
        ~F.exists("window", lambda v: F.exists(v, lambda x: x.isNull())))
    return (out.select(FLEET, "unit", "start_cycle", F.col("cycle").alias("end_cycle"), "window"),
            names, mean, std)


def prepare_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: standardised windows of 30 healthy readings of kept sensors and their deltas."""
    return training_windows(Workspace.of(spark, data_dir))[0]


def _order_key(seed: int, epoch) -> F.Column:
    return F.xxhash64(F.lit(seed), epoch if isinstance(epoch, F.Column) else F.lit(epoch), F.col("unit"),
                      F.col("end_cycle"))


def shuffled_order(windows: DataFrame, epochs: int, seed: int = SEED, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Per fleet and epoch, every window once in a seeded order, cut into batches.

    The order is that of a hash of seed, epoch and window key, so further windows never reorder
    the others. Ranks are computed without a per-fleet global sort in one task: the hash's top ten
    bits name a bucket, bucket counts give its offset, and rows are ranked within their bucket.

    There are as many rows as windows times epochs, so they are shuffled once, without their hash (taken
    again where they arrive, as random bits don't compress), in partitions that become more, not larger."""
    keys = cut_lineage(windows.select(FLEET, "unit", "end_cycle"))
    rows = keys.count() * epochs
    spread = keys.repartition(max(1, -(-rows // SENT_ROWS)), "unit", F.floor(F.col("end_cycle") / SEGMENT_CYCLES))
    e = spread.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    h = _order_key(seed, F.col("epoch"))
    e = e.withColumn("_b", F.shiftright(h, 54).cast("int"))
    sizes = e.groupBy(FLEET, "epoch", "_b").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.partitionBy(FLEET, "epoch").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut_lineage(sizes.withColumn("_off", F.coalesce(F.sum("_n").over(wo), F.lit(0))))
    e = e.repartition(max(1, -(-rows // SORTED_ROWS)), FLEET, "epoch", "_b").withColumn("_h", h)
    wr = Window.partitionBy(FLEET, "epoch", "_b").orderBy("_h", "unit", "end_cycle")
    j = e.withColumn("_r", F.row_number().over(wr)).join(sizes.select(FLEET, "epoch", "_b", "_off"), [FLEET, "epoch", "_b"])
    rank = F.col("_off") + F.col("_r") - 1
    out = j.withColumn("batch", F.floor(rank / F.lit(batch_size)).cast("long"))
    return out.select(FLEET, F.col("epoch").cast("int"), "batch", "unit", "end_cycle")


def shuffled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and epoch (1..50): the training windows reshuffled with seed 42 and cut into
    batches of 64, the last short batch kept."""
    return shuffled_order(prepare_training_windows(spark, data_dir), EPOCHS)


def _mini_batches(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The rows of all frames in order, ``size`` at a time; the last batch may be shorter."""
    rest = None
    for frame in frames:
        rest = frame if rest is None or rest.empty else pd.concat([rest, frame])
        while len(rest) >= size:
            yield rest.iloc[:size]
            rest = rest.iloc[size:]
    if rest is not None and not rest.empty:
        yield rest


def _shard_trainer(cfg: TrainConfig, shapes_by_fleet: dict, state: dict, epoch: int):
    """Trains on one shard, whose windows arrive in the epoch's order."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opt, total, batches, n = None, 0.0, 0, 0
        for pdf in _mini_batches(frames, cfg.batch_size):
            if opt is None:
                fleet, shard = int(pdf[FLEET].iloc[0]), int(pdf["shard"].iloc[0])
                f = shapes_by_fleet[fleet]
                params = vae.unflatten(state[fleet]["params"], f, cfg.latent_dim, cfg.window_size)
                opt_state = {"t": state[fleet]["t"],
                             "m": vae.unflatten(state[fleet]["m"], f, cfg.latent_dim, cfg.window_size),
                             "v": vae.unflatten(state[fleet]["v"], f, cfg.latent_dim, cfg.window_size)}
                opt = vae.Adam(params, cfg.lr, cfg.max_grad_norm, opt_state)
            x = np.stack(pdf["window"]).astype(float, copy=False).reshape(len(pdf), cfg.window_size, f)
            keys = np.stack([np.full(len(pdf), epoch), pdf["unit"].to_numpy(), pdf["end_cycle"].to_numpy()], axis=1)
            eps = vae.window_noise(keys, cfg.latent_dim, cfg.seed)
            loss, grads = vae.loss_and_grads(params, x, eps)
            opt.step(params, grads)
            total += loss
            batches += 1
            n += len(pdf)
        if opt is not None:
            yield pd.DataFrame({
                FLEET: [fleet], "shard": [shard], "n": [n], "batches": [batches],
                "loss_sum": [total], "t": [opt.state["t"]],
                "params": [vae.flatten(params).tolist()], "m": [vae.flatten(opt.state["m"]).tolist()],
                "v": [vae.flatten(opt.state["v"]).tolist()]})

    return run


SHARD_SCHEMA = ("fd_id int, shard long, n long, batches long, loss_sum double, t long, "
                "params array<double>, m array<double>, v array<double>")

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _run_epoch(laid: DataFrame, features: dict[int, int], cfg: TrainConfig, state: dict, epoch: int) -> list:
    """Each shard's result; Python tasks are sent one mini-batch of windows at a time."""
    data = laid.withColumn("_h", _order_key(cfg.seed, epoch)).sortWithinPartitions("_h", "unit", "end_cycle")
    sent = laid.sparkSession.sparkContext.broadcast(state)  # freed after the epoch, unlike what a task's code holds
    conf = laid.sparkSession.conf
    former = conf.get(_BATCH_ROWS)
    conf.set(_BATCH_ROWS, cfg.batch_size)
    try:
        return data.mapInPandas(lambda frames: _shard_trainer(cfg, features, sent.value, epoch)(frames), SHARD_SCHEMA).collect()
    finally:
        conf.set(_BATCH_ROWS, former)
        sent.destroy()


def train(windows: DataFrame, features: dict[int, int], cfg: TrainConfig) -> tuple[dict[int, dict], list[tuple]]:
    """Train one network per fleet of ``windows``; returns per-fleet weights and the loss
    history rows (fd_id, epoch, loss, batches, windows)."""
    ship_package_by_value()
    counts = {r[FLEET]: r["n"] for r in windows.groupBy(FLEET).agg(F.count(F.lit(1)).alias("n")).collect()}
    empty = [k for k in features if counts.get(k, 0) == 0]
    if empty:
        raise ValueError(f"no training windows for fleet(s) {sorted(empty)}")
    # a window travels as one array: with an array per reading, unpacking it takes longer than a training step
    laid = windows.select(FLEET, "unit", "end_cycle", F.flatten("window").alias("window"),
                          F.pmod(F.xxhash64("unit", "end_cycle"), F.lit(cfg.shards)).cast("long").alias("shard"))
    fleet_number = F.array_position(F.array(*[F.lit(k) for k in counts]), F.col(FLEET)) - 1
    laid = cut_lineage_in_place(laid.repartitionById(len(counts) * cfg.shards,
                                                     (fleet_number * cfg.shards + F.col("shard")).cast("int")))
    state = {}
    for k, f in features.items():
        p = vae.init_weights(f, cfg.latent_dim, cfg.window_size, cfg.seed)
        zeros = np.zeros_like(vae.flatten(p))
        state[k] = {"params": vae.flatten(p), "m": zeros, "v": zeros.copy(), "t": 0}
    history = []
    for epoch in range(1, cfg.epochs + 1):
        res = _run_epoch(laid, features, cfg, state, epoch)
        for k in features:
            rows = [r for r in res if r[FLEET] == k]
            n = np.array([r["n"] for r in rows], dtype=float)
            wts = n / n.sum()
            state[k] = {
                "params": sum(wt * np.asarray(r["params"]) for wt, r in zip(wts, rows)),
                "m": sum(wt * np.asarray(r["m"]) for wt, r in zip(wts, rows)),
                "v": sum(wt * np.asarray(r["v"]) for wt, r in zip(wts, rows)),
                "t": int(round(sum(wt * r["t"] for wt, r in zip(wts, rows)))),
            }
            batches = sum(r["batches"] for r in rows)
            history.append((k, epoch, sum(r["loss_sum"] for r in rows) / batches, batches, int(n.sum())))
    weights = {k: vae.unflatten(s["params"], features[k], cfg.latent_dim, cfg.window_size) for k, s in state.items()}
    return weights, history


def _fit(ws: Workspace, cfg: TrainConfig):
    key = ("_trained", *astuple(cfg))
    if key not in ws.__dict__:
        windows, names, mean, std = training_windows(ws, cfg.window_size, cfg.use_delta_features)
        windows = cut_lineage(windows)
        feats = {k: len(v) for k, v in names.items()}
        weights, history = train(windows, feats, cfg)
        ws.__dict__[key] = (weights, history, names, mean, std)
    return ws.__dict__[key]


def train_vae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: learned network tensors (one row per fleet and tensor)."""
    ws = Workspace.of(spark, data_dir)
    weights, _h, _n, _m, _s = _fit(ws, TrainConfig())
    rows = [(k, name, list(t.shape), t.ravel().tolist()) for k, p in sorted(weights.items()) for name, t in p.items()]
    return spark.createDataFrame(rows, "fd_id int, name string, shape array<int>, values array<double>")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet and epoch: the mean batch loss of the training run."""
    ws = Workspace.of(spark, data_dir)
    _w, history, _n, _m, _s = _fit(ws, TrainConfig())
    return spark.createDataFrame(history, "fd_id int, epoch int, loss double, batches long, windows long")


def vae_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fleet: prepare healthy windows, train, calibrate the threshold as the 99th percentile
    of sampled window errors over healthy windows, and save the detector tables to a new
    folder; returns the saved detector rows as read back."""
    import uuid

    from wearwatch.plans.reconstruction import scratch_root

    ws = Workspace.of(spark, data_dir)
    cfg = TrainConfig()
    weights, _history, names, mean, std = _fit(ws, cfg)
    sel = ws._selection()
    dets = []
    for k, p in sorted(weights.items()):
        sensors = [f for f in names[k] if not f.startswith("d_")]
        dets.append(store.Detector(
            detector_id=k, fd_id=k, input_dim=len(names[k]), latent_dim=cfg.latent_dim, window_size=cfg.window_size,
            sensors=sensors, use_delta=cfg.use_delta_features, mean=mean[k], std=std[k], threshold=0.0, weights=p))
    dets = ReconstructionModel(dets, ws.layout).calibrate(ws.healthy(30), sample=True).detectors
    meta = [(d.detector_id, d.fd_id, {"input_dim": d.input_dim, "latent_dim": d.latent_dim, "window_size": d.window_size},
             d.sensors, sel[d.fd_id][1], {f: mean[d.fd_id].get(f) for f in names[d.fd_id]},
             {f: std[d.fd_id].get(f) for f in names[d.fd_id]}, d.threshold, d.use_delta) for d in dets]
    mdf = spark.createDataFrame(meta, "detector_id long, fd_id int, model_config struct<input_dim:int,latent_dim:int,"
                                      "window_size:int>, sensor_cols array<string>, dropped_cols array<string>, "
                                      "mean map<string,double>, std map<string,double>, threshold double, "
                                      "use_delta_features boolean").withColumn("created_at", F.current_timestamp())
    wrows = [(d.detector_id, name, list(t.shape), t.ravel().tolist()) for d in dets for name, t in d.weights.items()]
    wdf = spark.createDataFrame(wrows, "detector_id long, name string, shape array<int>, values array<double>")
    folder = f"{scratch_root(spark).rstrip('/')}/wearwatch-trained-{uuid.uuid4().hex}"
    store.save(mdf, wdf, folder)
    saved, _ = store.load(spark, folder)
    return saved.select("detector_id", "fd_id", "created_at", "model_config", "sensor_cols", "dropped_cols",
                        "mean", "std", "threshold", "use_delta_features")
