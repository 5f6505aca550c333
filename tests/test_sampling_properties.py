"""Properties of the sampling and refit jobs, checked by brute force against the tables."""

import math

import numpy as np
from pyspark.sql import functions as F

from voxelframe.plans import modelling, training_logs
from voxelframe.sources.tables import read_table


def test_batches_draw_from_training_cases(spark, data_dir):
    root = str(data_dir / "sf0.001")
    draws = modelling.sample_batches(spark, root, epochs=(0, 3), steps=7, batch_size=3, seed=5)
    folds = modelling.assign_folds(spark, root).where(F.col("split") == "train").select("run_id", "case_id")
    assert draws.join(folds, ["run_id", "case_id"], "left_anti").count() == 0
    per_run = {r.run_id: r.n for r in draws.groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    runs = {r.run_id: r.world_size for r in read_table(spark, root, "runs").collect()}
    assert per_run and all(n == 2 * runs[r] * 7 * 3 for r, n in per_run.items())
    again = modelling.sample_batches(spark, root, epochs=(0, 3), steps=7, batch_size=3, seed=5)
    assert draws.exceptAll(again).count() == 0


def test_patches_count_foreground_at_their_origin(spark, data_dir):
    root = str(data_dir / "sf0.001")
    patches = modelling.extract_patches(spark, root, steps=5, batch_size=2, seed=3).collect()
    cases = {r.case_id: r for r in read_table(spark, root, "cases").collect()}
    plans = {r.run_id: r.patch_size for r in modelling._run_plans(spark, root).collect()}
    assert patches
    forced = 0
    for p in patches:
        c = cases[p.case_id]
        dims = c.shape[1:]
        seg = np.asarray(c.seg).reshape(dims)
        o, ps = np.asarray(p.origin), np.asarray(plans[p.run_id])
        lo, hi = np.maximum(o, 0), np.minimum(o + ps, dims)
        assert p.fg_voxels == int(np.count_nonzero(seg[lo[0]:hi[0], lo[1]:hi[1], lo[2]:hi[2]]))
        if p.forced:
            forced += 1
            if np.count_nonzero(seg):
                assert p.fg_voxels > 0
    assert 0.15 < forced / len(patches) < 0.55


def test_quantiles_within_rank_tolerance(spark, data_dir):
    root = str(data_dir / "sf0.01")
    q = {(r.run_id, r.epoch): r for r in training_logs.approx_step_loss_quantiles(spark, root).collect()}
    from voxelframe.operators.steps import latest_steps
    s = latest_steps(read_table(spark, root, "step_log")).where(F.col("phase") == "train").toPandas()
    s = s[np.isfinite(s["loss"].astype(float))]
    for (run, epoch), g in s.groupby(["run_id", "epoch"]):
        v = np.sort(g["loss"].to_numpy())
        n = len(v)
        r = q[(run, epoch)]
        assert r.n == n
        for val, frac in ((r.p50, 0.5), (r.p95, 0.95)):
            target = math.ceil(frac * n)
            ranks = np.flatnonzero(v == val) + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9


def test_refit_starts_at_the_saved_loss_and_descends(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    losses = modelling.full_batch_refit(spark, root, n_steps=3, out=scratch).toPandas()
    assert set(losses["iteration"]) == {0, 1, 2, 3}
    grads = modelling.full_batch_gradient(spark, root)
    assert grads.count() > 0
    first = losses[losses.iteration == 0].set_index(["run_id", "tag"])["loss"]
    last = losses[losses.iteration == 3].set_index(["run_id", "tag"])["loss"]
    assert (last <= first + 1e-9).mean() > 0.8
    saved = spark.read.parquet(scratch)
    assert saved.select("run_id", "tag").distinct().count() == len(first)


def test_refit_matches_numpy_adamw(spark, data_dir, scratch):
    """Five full-batch AdamW steps replayed in NumPy for every saved model of one run."""
    from voxelframe.plans import modelling as M
    root = str(data_dir / "sf0.001")
    losses = M.full_batch_refit(spark, root, n_steps=5, out=scratch).toPandas()
    md = {r.run_id: r for r in M._model_dataset(spark, root).collect()}
    cases = M._valid_cases(spark, root, ("image", "seg"), True).collect()
    state = read_table(spark, root, "model_state").dropDuplicates(["run_id", "tag", "param_id"]).toPandas()
    checked = 0
    for (run, tag), g in state.groupby(["run_id", "tag"]):
        if run not in md or (run, tag) not in set(zip(losses.run_id, losses.tag)):
            continue
        c, k, ds = md[run].C, md[run].K, md[run].dataset_id
        g = g.sort_values("param_id")
        w, m, v, t = (g[col].to_numpy(dtype=float) for col in ("weight", "m", "v", "step"))
        t = float(t[0])
        xs, ys = [], []
        for cs in cases:
            if cs.dataset_id != ds:
                continue
            x = np.asarray(cs.image, dtype=float).reshape(c, -1)
            ok = ~np.isnan(x).any(axis=0)
            xs.append(x[:, ok])
            ys.append(np.asarray(cs.seg)[ok])
        x, y = np.concatenate(xs, axis=1), np.concatenate(ys)
        feats = np.vstack([np.ones((1, y.size)), x])
        got = losses[(losses.run_id == run) & (losses.tag == tag)].set_index("iteration")["loss"]
        for it in range(6):
            z = w.reshape(k + 1, c + 1) @ feats
            p = np.exp(z - z.max(axis=0))
            p /= p.sum(axis=0)
            assert abs(got[it] - (-np.log(p[y, np.arange(y.size)]).mean())) < 1e-9
            err = p.copy()
            err[y, np.arange(y.size)] -= 1
            grad = (err @ feats.T).ravel() / y.size
            grad = grad * 0.3 / max(np.linalg.norm(grad), 0.3)
            m = 0.9 * m + 0.1 * grad
            v = 0.999 * v + 0.001 * grad * grad
            lr = 2e-4 * min(t / 100, 1)
            t += 1
            w = w - lr * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
        checked += 1
    assert checked > 0
