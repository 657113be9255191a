"""Hard negatives against scoring all pairs, and the bounds that spare most scores."""

import numpy as np
import pytest

from dialmart.llm import hard_negatives as mine

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def all_pairs(rows, anchors, mining):
    """Results by scoring every row with every anchor."""
    whole = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label, _ in rows]
    out = []
    for i, anchor, label in whole:
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), j, other) for j, v, other in whole)
        for score, positive, _ in [x for x in scored if x[2] == label and x[1] != i][:mining.positives]:
            fits = [x for x in scored if x[2] != label
                    and mining.least_percent * score >= 100 * x[0] >= mining.most_percent * score]
            out += [(i, positive, rank, j, -score, -found) for rank, (found, j, _) in enumerate(fits[:mining.negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("mining, blocks", [(mine.Mining(), 40), (mine.Mining(3, 4, 50, 100), 32_768)])
def test_negatives_are_those_of_all_pairs(spark, monkeypatch, mining, blocks):
    monkeypatch.setattr(mine, "ROW_BLOCK", blocks)
    monkeypatch.setattr(mine, "ANCHOR_BLOCK", blocks)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((6, 20))
    vectors = 0.4 * rng.standard_normal((500, 20)) + centres[rng.integers(0, 6, 500)]
    vectors[100:130] = vectors[100]  # scores that tie
    vectors[130] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 4)), "x") for i, v in enumerate(vectors)]
    odd = [(600, None, 1, "x"), (605, [float("nan")] * 20, 1, "x"), (610, [None] * 20, 1, "x"), (615, [1.0], 1, "x"),
           (620, [1.0] * 20, None, "x"), (None, [1.0] * 20, 1, "x"), (625, [], 1, "x")]
    frame = spark.createDataFrame([*rows, *odd, rows[5], rows[7]], SCHEMA).repartition(4)
    found = sorted(tuple(r) for r in mine.hard_negatives(frame, "vec_id % 5 = 0", mining).collect())
    assert found == all_pairs(rows, range(0, 500, 5), mining) and len(found) > 500


def test_without_anchors_or_rows_there_is_nothing(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 1, "x"), (2, [1.0, 2.0], 2, "x")], SCHEMA)
    assert mine.hard_negatives(frame, "vec_id > 5").count() == 0
    assert mine.hard_negatives(frame.where("vec_id > 5"), "true").count() == 0


def test_bounds_hold_and_leave_few_rows_to_score():
    rng = np.random.default_rng(6)
    vectors = rng.integers(-400, 400, (4000, 64))
    vectors[:5] *= np.array([0, 1, 1000, 3, 7])[:, None]
    frame = mine.rotations(64)
    codes = mine.RowCodes(vectors, frame)
    for anchor in (*vectors[:6], np.ones(64, int), np.eye(64, dtype=int)[3] * 90_000):
        low, high = mine.AnchorPlanes(anchor, frame).bounds(codes, slice(None))
        scores = vectors @ anchor
        assert (low <= scores).all() and (scores <= high).all()
    low, high = mine.AnchorPlanes(vectors[9], frame).bounds(codes, slice(None))
    assert (high >= vectors[9] @ vectors[9]).sum() < 10
