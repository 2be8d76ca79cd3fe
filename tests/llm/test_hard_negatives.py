import math
import random

import pytest

from sectorscope.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score long, block string"


def by_brute_force(rows, anchors, positives, negatives):
    def usable(rows):
        return [
            (i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
        ]

    out = []
    for anchor, v, label in usable(anchors):
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i, other) for i, w, other in usable(rows) if len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fit = [(s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fit[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize(("positives", "negatives"), [(5, 5), (3, 2), (1, 7)])
def test_same_negatives_as_by_brute_force(spark, positives, negatives):
    pick = random.Random(5)
    # Coarse components give many equal scores.
    rows = [(i, [pick.randrange(-2, 5) / 8 for _ in range(3)], pick.randrange(3)) for i in range(300)]
    rows += [
        (400, None, 1), (401, [1.0, None, 0.0], 1), (402, [float("nan"), 1.0, 0.0], 1), (403, [float("inf"), 0.0, 0.0], 2), (404, [1.0, 1.0, 1.0], None),
        (None, [1.0, 1.0, 1.0], 1), (405, [1.0, 1.0], 1), (406, [1.0, 0.9], 2), (410, [1.0, 0.8], 1), (407, [], 1), (408, [], 2), (420, [0.5, 0.5, 0.5], 9),
        (30, rows[30][1], rows[30][2]), (31, rows[31][1], rows[31][2]), (430, [4e5, 4e5, 2e5], 1), (431, [4e5, 4e5, 2e5], 2), (440, [4e5, 4e5, 2e5], 1),
    ]
    anchors = [r for r in rows if r[0] is not None and r[0] % 10 == 0]
    table, chosen = (spark.createDataFrame([(*r, 1, "x") for r in part], SCHEMA) for part in (rows, anchors))
    got = hard_negatives(table, chosen, positives, negatives)
    assert sorted(map(tuple, got.collect())) == by_brute_force(rows, anchors, positives, negatives)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0], 1, 1, "x")], SCHEMA)
    assert hard_negatives(table, table.limit(0)).count() == 0
    assert hard_negatives(table.limit(0), table).count() == 0
