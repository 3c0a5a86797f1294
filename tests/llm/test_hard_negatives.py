"""Hard negatives against a search over all pairs."""

import numpy as np

from tidewater.llm import hard_negatives


def plain(rows, anchors, positives=5, negatives=10, low=30, high=90):
    """The whole result from the scores of all pairs."""
    rows = [r for r in rows if None not in r]
    out = []
    for a, label, own in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v, strict=False)), i, other) for i, other, v in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [(-n, i) for n, i, other in scored if other != label and low * -s <= 100 * -n <= high * -s][:negatives]
            out += [(a, p, rank, i, -s, n) for rank, (n, i) in enumerate(fit, 1)]
    return sorted(out)


def test_negatives_match_search_over_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12)) * 40
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + rng.normal(size=12) * 15).astype(int).tolist()) for i in range(700)]
    rows += [(700 + i, i % 4, rows[5][2]) for i in range(40)]  # ties
    rows += [(None, 1, rows[0][2]), (741, None, rows[0][2]), (742, 1, None), (743, 2, [9]), (744, 2, []), (800, 3, [0] * 12), (801, 3, [-x for x in rows[0][2]]), (900, 7, rows[1][2])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, vector array<long>, rank string")
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 50 = 0"))
    wanted = plain(rows, set(range(0, 901, 50)))
    assert len(wanted) > 300
    assert sorted(tuple(r) for r in found.collect()) == wanted


def test_blocks_and_slices_of_any_size_agree(spark):
    rng = np.random.default_rng(4)
    rows = [(i, i % 3, rng.integers(-50, 90, 8).tolist()) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    sizes = hard_negatives.SLICE_ROWS, hard_negatives.BLOCK_ANCHORS
    try:
        hard_negatives.SLICE_ROWS, hard_negatives.BLOCK_ANCHORS = 70, 4
        found = hard_negatives.hard_negatives(table, table.where("vec_id % 20 = 0"), positives=2, negatives=3, low=10, high=95)
        assert sorted(tuple(r) for r in found.collect()) == plain(rows, set(range(0, 300, 20)), 2, 3, 10, 95)
    finally:
        hard_negatives.SLICE_ROWS, hard_negatives.BLOCK_ANCHORS = sizes


def test_large_numbers_repeated_anchors_and_no_rows(spark):
    schema = "vec_id long, label int, vector array<long>"
    big = 1 << 29
    rows = [(1, 0, [big, 3]), (1, 0, [big, 3]), (2, 0, [big, 1]), (3, 1, [big // 2, 7]), (4, 1, [big // 2, 9]), (5, 1, [big, 9])]
    table = spark.createDataFrame(rows, schema)
    found = hard_negatives.hard_negatives(table, table.where("vec_id = 1"))
    assert sorted(tuple(r) for r in found.collect()) == plain([rows[0], *rows[2:]], {1})
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(table, table.where("vec_id = 99")).count() == 0
