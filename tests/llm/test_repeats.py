import re

from sectorscope.llm.repeats import cut_repeats, without_repeats
from tests.llm.conftest import words


def by_brute_force(rows, window):
    first, split = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows if i is not None}
    for i in sorted(split):
        for at in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][at : at + window]), i)
    kept = {}
    for i, own in split.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at : at + window])] < i:
                gone.update(range(at, at + window))
        kept[i] = " ".join(w for at, w in enumerate(own) if at not in gone)
    return kept


def odd_rows():
    shared = words(0, 70)
    return [
        (1, shared), (2, f"before {shared}\nafter"), (3, words(10, 50)), (4, words(10, 49)), (5, shared.replace(" ", "\t ")),
        (6, f"{words(500, 30)} {words(20, 60)} {words(900, 10)} {words(5, 55)}"), (7, "again " * 130), (8, "again " * 60),
        (9, None), (10, ""), (11, " \n"), (12, words(2000, 9000)), (13, words(2500, 8000)), (13, words(2500, 8000)), (None, shared),
    ]


def test_same_words_go_as_by_brute_force(table):
    rows = odd_rows()
    for window in (50, 5):
        got = {r.doc_id: r.out.kept for r in cut_repeats(table(rows), "out", window).collect() if r.doc_id is not None}
        assert got == by_brute_force(rows, window)


def test_passages_that_a_later_text_holds_twice_go_twice(table):
    shared = words(0, 60)
    twice = f"{words(100, 70)} {shared} {words(200, 70)} "
    rows = [(1, f"{shared} {words(300, 70)}"), (2, twice + twice)]
    got = {r.doc_id: r.out for r in cut_repeats(table(rows), "out").collect()}
    assert got[2].n_removed == 120
    assert {i: out.kept for i, out in got.items()} == by_brute_force(rows, 50)


def test_other_columns_and_clean_texts_stay(table):
    docs = table(odd_rows())
    done = without_repeats(docs)
    assert done.columns == docs.columns and done.count() == docs.count()
    rows = {r.doc_id: r for r in done.collect()}
    assert rows[1].text == words(0, 70) and rows[9].text is None and rows[11].text == " \n"
    assert rows[2].text == "before after" and rows[2].n_chars == 12 and rows[2].cut == "cut"
    assert without_repeats(table([])).count() == 0
