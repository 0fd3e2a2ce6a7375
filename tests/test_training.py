"""Training against a plain loop over the same shards, and its reading of windows as a stream."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from wearwatch.operators import vae
from wearwatch.plans import training
from wearwatch.plans.training import TrainConfig

CFG = TrainConfig(latent_dim=2, window_size=5, epochs=2, batch_size=16, shards=3)


def initial(f):
    p = vae.flatten(vae.init_weights(f, CFG.latent_dim, CFG.window_size, CFG.seed))
    return {"params": p, "m": np.zeros_like(p), "v": np.zeros_like(p), "t": 0}


def test_shards_train_on_every_window_in_seeded_order(spark):
    rng, features = np.random.default_rng(4), {1: 3, 4: 2}
    rows = [(k, u, c, rng.standard_normal((CFG.window_size, f)).tolist())
            for k, f in features.items() for u in range(5) for c in range(30 + 3 * k)]
    windows = spark.createDataFrame(rows, "fd_id int, unit int, end_cycle int, window array<array<double>>")
    weights, history = training.train(windows, features, CFG)
    assert [h[:2] + h[4:] for h in history] == [(1, 1, 165), (4, 1, 210), (1, 2, 165), (4, 2, 210)]

    keyed = windows.withColumn("shard", F.pmod(F.xxhash64("unit", "end_cycle"), F.lit(CFG.shards)))
    for k, f in features.items():
        state = initial(f)
        for epoch in range(1, CFG.epochs + 1):
            order = keyed.where(F.col("fd_id") == k).withColumn("h", training._order_key(CFG.seed, epoch)).orderBy("h").collect()
            results = []
            for shard in range(CFG.shards):
                own = [r for r in order if r.shard == shard]
                p, m, v = (vae.unflatten(state[x].copy(), f, CFG.latent_dim, CFG.window_size) for x in ("params", "m", "v"))
                opt = vae.Adam(p, CFG.lr, CFG.max_grad_norm, {"t": state["t"], "m": m, "v": v})
                for i in range(0, len(own), CFG.batch_size):
                    b = own[i:i + CFG.batch_size]
                    eps = vae.window_noise(np.array([(epoch, r.unit, r.end_cycle) for r in b]), CFG.latent_dim, CFG.seed)
                    opt.step(p, vae.loss_and_grads(p, np.array([r.window for r in b]), eps)[1])
                results.append((len(own) / len(order), vae.flatten(p), vae.flatten(opt.state["m"]),
                                vae.flatten(opt.state["v"]), opt.state["t"]))
            state = {x: sum(r[0] * r[i] for r in results) for i, x in enumerate(("params", "m", "v", "t"), 1)}
            state["t"] = int(round(state["t"]))
        assert np.allclose(vae.flatten(weights[k]), state["params"], rtol=1e-9, atol=1e-12)


def test_a_learner_holds_one_batch_of_windows(monkeypatch):
    steps, rng = [], np.random.default_rng(5)
    kernel = vae.loss_and_grads
    monkeypatch.setattr(vae, "loss_and_grads", lambda p, x, eps: steps.append(len(x)) or kernel(p, x, eps))

    def frames():
        for i in range(12):
            assert sum(steps) > 10 * i - CFG.batch_size  # what came before is trained on, but for a started batch
            yield pd.DataFrame({"fd_id": 1, "shard": 0, "unit": i, "end_cycle": range(10),
                                "window": list(rng.standard_normal((10, CFG.window_size, 3)))})

    result, = training._shard_trainer(CFG, {1: 3}, {1: initial(3)}, 1)(frames())
    assert steps == [16] * 7 + [8] and result["n"].item() == 120


def test_shuffled_batches_are_sorted_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(training, "SORTED_ROWS", 100, raising=False)
    windows = spark.range(200).selectExpr("1 AS fd_id", "id % 10 AS unit", "id DIV 10 AS end_cycle")
    out = training.shuffled_order(windows, epochs=3, batch_size=16)
    assert max(r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()) < 300
    assert out.select("epoch", "unit", "end_cycle").distinct().count() == out.count() == 600
    sizes = {(r.epoch, r.batch): r["count"] for r in out.groupBy("epoch", "batch").count().collect()}
    assert sizes == {(e, b): 16 if b < 12 else 8 for e in (1, 2, 3) for b in range(13)}
