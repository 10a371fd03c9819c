"""Hard negatives against scores of all rows. All vectors are made up for the tests."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from vellum.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, score string, row string"


def mined_from_all_rows(rows, anchor):
    """Anchor, positive, rank, negative and their scores, for every anchor."""
    rows = {row[0]: (row[1], [math.floor(256 * x) for x in row[2]]) for row in rows}
    result = []
    for one, (label, vector) in rows.items():
        if not anchor(one):
            continue
        score = {other: sum(map(int.__mul__, vector, rows[other][1])) for other in rows}
        ranked = sorted(rows, key=lambda other: (-score[other], other))
        for positive in [other for other in ranked if rows[other][0] == label and other != one][:5]:
            hard = [other for other in ranked if rows[other][0] != label
                    and 50 * score[positive] <= 100 * score[other] <= 95 * score[positive]]
            result += [(one, positive, rank + 1, other, score[positive], score[other]) for rank, other in enumerate(hard[:3])]
    return sorted(result)


def test_equal_to_a_search_of_all_rows(spark, monkeypatch):
    for name, value in (("SHARD_ROWS", 150), ("BLOCK_ANCHORS", 10), ("LEAF_ROWS", 8)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(6)
    rows = [(i, rng.randrange(4), [float(np.float32(rng.gauss(0.3, 0.4))) for _ in range(5)]) for i in range(400)]
    rows += [(400 + i, i % 3, rows[7][2]) for i in range(40)]  # ties
    odd = [(None, 1, [1.0] * 5), (500, None, [1.0] * 5), (501, 1, None), (502, 1, [1.0, None, 1.0, 1.0, 1.0]),
           (503, 1, [math.nan] * 5), (504, 1, [math.inf] * 5), rows[3]]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows + odd], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == mined_from_all_rows(rows, lambda row: row % 20 == 0)


def test_few_rows(spark):
    mine = lambda rows: hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, vector array<float>"),
                                                           F.lit(True)).collect()
    assert mine([]) == []
    assert mine([(1, 1, [1.0])]) == []
    assert mine([(1, 1, [1.0]), (2, 1, [1.0, 5.0]), (3, 2, [0.75])]) == [(1, 2, 1, 3, 65536, 49152), (2, 1, 1, 3, 65536, 49152)]
    assert mine([(1, 1, []), (2, 2, [])]) == []


def test_search_skips_boxes_outside_the_windows():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(5000, 2)) * 100)
    tree = hard_negatives.Tree(np.arange(5000), vectors)
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    tree.vectors = tree.vectors.view(Counted)
    (best,) = hard_negatives.search([tree], np.array([3.0, -2.0]), 4, np.array([-np.inf]), np.array([np.inf]))
    scores = vectors @ np.array([3.0, -2.0])
    assert best == [(scores[row], row) for row in np.lexsort((np.arange(5000), -scores))[:4]]
    assert sum(scored) < 2500
