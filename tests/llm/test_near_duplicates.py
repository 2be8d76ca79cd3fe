import random

import pandas as pd

from sectorscope.llm import near_duplicates as module
from sectorscope.llm.components import connected_components
from sectorscope.llm.near_duplicates import near_duplicates, without_near_duplicates
from tests.llm.conftest import words


def by_brute_force(rows, size):
    sets = {}
    for i, text in rows:
        own = (text or "").lower().split()
        sets[i] = {tuple(own[a : a + size]) for a in range(max(len(own) - size + 1, 1))} if own else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited_copies(n):
    """Copies of one text, each with some words changed, so that not all pairs are similar."""
    random.seed(5)
    base = words(0, 120).split()
    for i in range(n):
        own = list(base)
        for at in random.sample(range(120), i % 9):
            own[at] = f"new{i}-{at}"
        yield 100 + i, " ".join(own)


def test_groups_equal_those_of_all_pairs(table):
    rows = [*edited_copies(90), (1, None), (2, ""), (3, "One"), (4, "one"), (5, words(0, 120)), (6, words(0, 120).upper()),
            (7, words(300, 4)), (8, words(300, 4)), (9, words(1000, 6000)), (10, words(1100, 6000))]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(rows), shingle_words=2).collect()}
    assert got == by_brute_force(rows, 2)


def test_pairs_are_found_among_many_texts_on_one_template(table, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 8)  # so that a few hundred texts crowd their nodes
    # Two texts of a pair share 115 of 143 words, or 0.804, and texts of different pairs 100 of 158.
    rows = [(i, f"{words(0, 100)} {words(1000 + i // 2 * 15, 15)} {words(10_000 + i * 14, 14)}") for i in range(400)]
    got = {r.doc_id: r.component_id for r in near_duplicates(table(rows), shingle_words=1).collect()}
    assert got == {i: i // 2 * 2 for i in range(400)}


def test_texts_linked_on_one_level_are_one_component_on_the_next(table, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 8)
    compare, levels = module._compared, []

    def recorded(blocks, *rest):
        links = compare(blocks, *rest)
        here = {c for r in blocks.select("docs.component").collect() for c in r.component}
        levels.append((here, [(r.a, r.b) for r in links.collect()]))
        return links

    monkeypatch.setattr(module, "_compared", recorded)
    rows = [(i, f"{words(0, 100)} {words(1000 + i // 2 * 15, 15)} {words(10_000 + i * 14, 14)}") for i in range(200)]
    near_duplicates(table(rows), shingle_words=1).collect()
    assert len(levels) > 1 and levels[0][1]
    for (_, links), (here, _) in zip(levels, levels[1:]):
        assert not [link for link in links if here.issuperset(link)]


def test_one_of_each_group_stays(table):
    rows = [(3, words(0, 40)), (2, words(0, 40)), (2, words(0, 40)), (5, None), (5, None), (6, ""), (None, words(0, 40)), (8, words(90, 9))]
    docs = table(rows)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 2, 5, 6, 8]
    assert without_near_duplicates(table([])).count() == 0


def test_long_chains_and_stars_are_one_component(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)] + [(5, i) for i in range(6, 60)]
    random.seed(1)
    random.shuffle(chain)
    links = spark.createDataFrame(pd.DataFrame(chain, columns=["a", "b"]))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 1000 for i in range(1000, 1301)}, **{i: 5 for i in range(5, 60)}}
