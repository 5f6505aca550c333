"""Connected components, clean-up, lesion detection and ensembles against brute force on made-up volumes."""

import numpy as np
import pytest

from voxelframe.operators import lesions

SCORED = "run_id long, case_id long, dataset_id int, z int, y int, x int, n_voxels long, seg array<int>, pred array<int>, usable boolean, declared array<int>, classes array<struct<class_id:int,name:string,labels:array<int>>>"
CLASSES = [(1, "one", [1]), (2, "two", [2]), (3, "both", [1, 2])]


def flood(volume):
    """Components as sorted lists of voxels, each with its value, in order of their first voxel."""
    seen, out = set(), []
    for at in np.ndindex(volume.shape):
        if at in seen:
            continue
        part, todo = [], [at]
        seen.add(at)
        while todo:
            v = todo.pop()
            part.append(v)
            for axis in range(3):
                for step in (-1, 1):
                    w = tuple(v[a] + step * (a == axis) for a in range(3))
                    if all(0 <= w[a] < volume.shape[a] for a in range(3)) and w not in seen and volume[w] == volume[at]:
                        seen.add(w)
                        todo.append(w)
        out.append((volume[at], sorted(part)))
    return out


def dice(a, b):
    return 2 * (a & b).sum() / (a.sum() + b.sum()) if a.sum() + b.sum() else None


@pytest.fixture(scope="module")
def volumes():
    rng = np.random.default_rng(4)
    shapes = [(3, 4, 5), (1, 6, 6), (4, 4, 4), (1, 1, 1), (5, 2, 3)] * 3
    return [(run, case, *(rng.choice(3, s, p=(0.5, 0.3, 0.2)) for _ in range(2))) for run in (1, 2) for case, s in enumerate(shapes)]


def table(spark, volumes):
    rows = [(r, c, 9, *s.shape, s.size, s.ravel().tolist(), p.ravel().tolist(), True, [0, 1, 2], CLASSES) for r, c, s, p in volumes]
    return spark.createDataFrame([*rows, (1, 99, 9, 1, 1, 2, 2, [1, 1], [1], False, [0, 1, 2], CLASSES)], SCORED)


def test_components_equal_a_flood_fill():
    rng = np.random.default_rng(0)
    for shape in [(1, 1, 1), (6, 5, 7), (1, 9, 9), (9, 1, 9), (9, 9, 1)] * 10:
        volume = rng.integers(0, 2 + shape[0] % 2, shape)
        want = np.zeros(shape, int)
        for _, part in flood(volume):
            for v in part:
                want[v] = np.ravel_multi_index(part[0], shape)
        assert (lesions.components(volume) == want).all()


def test_cleaning_keeps_the_largest_component(spark, volumes):
    want = {}
    for run in (1, 2):
        for label in (1, 2):
            before, after, removed = [], [], 0
            for r, _, seg, pred in volumes:
                if r != run:
                    continue
                parts = [p for value, p in flood(pred) if value == label]
                clean = np.zeros(pred.shape, bool)
                for v in max(parts, key=len, default=[]):  # max takes the first of equals
                    clean[v] = True
                removed += int((pred == label).sum() - clean.sum())
                if ((seg == label) | (pred == label)).any():
                    before.append(dice(seg == label, pred == label))
                    after.append(dice(seg == label, clean))
            want[run, label] = len(before), np.mean(before), np.mean(after), removed, np.mean(after) - np.mean(before) > 1e-9
    got = {(r.run_id, r.label): r[2:] for r in lesions.choose_postprocessing(table(spark, volumes)).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][3:] == want[k][3:] and np.allclose(got[k][1:3], want[k][1:3], rtol=1e-12)


def test_lesions_are_found_missed_or_invented(spark, volumes):
    def alone(mask, other):
        parts = [p for value, p in flood(mask) if value]
        lonely = [len(p) for p in parts if not any(other[v] for v in p)]
        return np.array([len(parts), len(lonely), sum(lonely)])

    got = {(r.run_id, r.class_id): r for r in lesions.lesion_detection(table(spark, volumes)).collect()}
    assert len(got) == 6
    for (run, class_id), r in got.items():
        of = [np.isin(v, CLASSES[class_id - 1][2]) for q in volumes if q[0] == run for v in q[2:]]
        assert tuple(r[3:]) == tuple(sum(np.r_[alone(a, b), alone(b, a)] for a, b in zip(of[::2], of[1::2])))
