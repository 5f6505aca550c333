"""Cases stored as 3-D blocks: together they are the case, and a patch needs only those it touches."""

import numpy as np
import pytest
from voxelframe.plans import modelling
from voxelframe.sources.tables import read_table


@pytest.mark.parametrize("block", [(16, 16, 16), (3, 5, 7)])
def test_tiles_stitched_block_by_block_equal_whole_cases(spark, data_dir, block):
    root = str(data_dir / "sf0.001")
    whole = {(r.run_id, r.case_id): r for r in modelling.stitch_tiles(spark, root).collect()}
    dims = {r.case_id: (r.z, r.y, r.x) for r in modelling._valid_cases(spark, root, (), False).collect()}
    pred = {k: np.full(dims[k[1]], -1) for k in whole}
    probs = {k: np.full((len(r.probs) // len(r.pred), *dims[k[1]]), np.nan) for k, r in whole.items()}
    for r in modelling.stitch_case_blocks(spark, root, block=block).collect():
        at = tuple(slice(o, o + s) for o, s in zip(r.origin, r.size))
        assert all(s <= b for s, b in zip(r.size, block)) and (pred[r.run_id, r.case_id][at] == -1).all()
        pred[r.run_id, r.case_id][at] = np.reshape(r.pred, r.size)
        probs[r.run_id, r.case_id][:, *at] = np.reshape(r.probs, (-1, *r.size))
    assert whole
    for k, r in whole.items():
        assert np.allclose(probs[k].ravel(), r.probs, rtol=0, atol=1e-12)
        sure = np.diff(np.sort(probs[k], axis=0)[-2:], axis=0)[0].ravel() > 1e-12  # sums in another order may break exact ties otherwise
        assert (pred[k].ravel() == np.array(r.pred))[sure].all() and pred[k].min() >= 0
