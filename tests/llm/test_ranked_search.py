import math
import re
from collections import Counter

import pytest

from sectorscope.llm.ranked_search import ranked_search
from tests.llm.conftest import words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def by_brute_force(docs, items, k):
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    out = []
    for item in {i for i, _ in items}:
        terms = {t for i, text in items if i == item for t in TERM.findall((text or "").translate(LOWER))}
        scores = []
        for doc, c in counted:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms if c[t]
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("k", [3, 50])
def test_best_documents_as_by_brute_force(spark, table, k):
    docs = [
        *((i, " ".join(f"w{i * j % 23}" for j in range(i % 40 + 1))) for i in range(150)), (200, None), (201, ""), (202, "--- ..."),
        (203, "É é É W1, w1; W1"), (204, "w1 " * 5000), (205, words(0, 20)), (206, words(0, 20)), (206, words(0, 20)),
    ]
    items = [(1, "w1 W2 w3 w3"), (2, "é É"), (3, ""), (4, None), (5, "nowhere"), (6, words(0, 30)), (7, "w5"), (7, "w6 w1"), (6, words(0, 30))]
    queries = spark.createDataFrame([(i, t, 0, "x") for i, t in items], "item_id long, text string, score int, doc_id string")
    got = ranked_search(table(docs), queries, k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == by_brute_force(docs, items, k)


def test_empty_tables(spark, table):
    queries = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert ranked_search(table([]), queries).count() == 0
    assert ranked_search(table([(1, None)]), queries).count() == 0
    assert ranked_search(table([(1, "w1")]), queries.limit(0)).count() == 0
