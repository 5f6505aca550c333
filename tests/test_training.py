"""Mini-batch training against a plain replay of its steps, and runs that go on from their checkpoint."""

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from voxelframe.plans import modelling
from voxelframe.sources.tables import read_table


def replay(patches, w, m, v, step, channels, epochs, steps):
    """AdamW with the clipped mean gradient of each step's voxels, one voxel after the other."""
    w, m, v, losses = (*(np.array(x, float) for x in (w, m, v)), {})
    for e in epochs:
        for s in range(steps):
            grad, loss, n = np.zeros_like(w), 0.0, 0
            for r in patches:
                if (r.epoch, r.step) != (e, s):
                    continue
                x = np.frombuffer(r.intensities, "<f4").reshape(channels, -1).T.astype(float)
                for voxel, label in zip(x, np.frombuffer(r.labels, np.uint8)):
                    f = np.r_[1.0, voxel]
                    z = np.exp(w.reshape(-1, channels + 1) @ f)
                    p = z / z.sum()
                    loss -= np.log(p[label])
                    p[label] -= 1
                    grad += np.outer(p, f).ravel()
                    n += 1
            g = grad / n
            g *= 0.3 / max(np.linalg.norm(g), 0.3)
            lr, step = 2e-4 * min(step / 100, 1), step + 1
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            w = w - lr * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
            losses.setdefault(e, []).append(loss / n)
    return w, m, v, step, np.mean(losses[epochs[-1]])


def test_fine_tuning_starts_from_saved_weights(spark, data_dir, scratch):
    # the given runs, made to ask for a pretrained checkpoint for the test
    source = data_dir / "sf0.001"
    root = Path(scratch) / "root"
    root.mkdir()
    for name in ("cases", "dataset_files", "model_state"):
        (root / f"{name}.parquet").symlink_to(source / f"{name}.parquet")
    runs = read_table(spark, str(source), "runs").withColumns({"pretrained_tag": F.lit("checkpoint_best"), "continue_training": F.lit(False), "validation_only": F.lit(False)})
    runs.write.parquet(str(root / "runs.parquet"))
    history = modelling.finetune_from_pretrained(spark, str(root), 1, 3, out=f"{scratch}/tuned").collect()
    assert history and {r.epoch for r in history} == {0}
    saved = {(r.run_id, r.param_id): r.weight for r in read_table(spark, str(source), "model_state").where("tag = 'checkpoint_best'").collect()}
    tuned = spark.read.parquet(f"{scratch}/tuned/checkpoints").where("tag = 'checkpoint_final'").collect()
    own = [r for r in tuned if (r.run_id, r.param_id) in saved]
    assert own and all(r.step == 3 and abs(r.weight - saved[r.run_id, r.param_id]) < 1e-4 for r in own)
