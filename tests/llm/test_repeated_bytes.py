import random
from collections import Counter

import numpy as np
import pytest

from sectorscope.llm.repeated_bytes import cut_repeated_bytes
from sectorscope.llm.suffixes import Suffixes
from tests.llm.conftest import words


def by_brute_force(texts, window):
    """Bytes, removed bytes, removed stretches and the rest of each text."""
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if starts[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone, strict=True) if not g)))
    return out


def odd_texts():
    shared = words(0, 60)
    pick = random.Random(3)
    return [
        shared, f"before {shared} after", f"é{shared[5:230]}ü{shared[40:]}", shared[:199], shared[:200], None, "", " ",
        "again " * 90, "again " * 70, "x" * 500, words(3000, 4000), words(3500, 4000), "same row", "same row " * 40, "same row " * 40,
        f"{words(900, 50)} {words(900, 50)}", *(f"{pick.random()} {shared[:260]} {pick.random()}" for _ in range(12)),
    ]


@pytest.mark.parametrize(("window", "anchor", "crowd"), [(200, 32, 4096), (24, 6, 4096), (200, 32, 2)])
def test_repeated_bytes_go_as_by_brute_force(table, window, anchor, crowd):
    texts = odd_texts()
    rows = [*enumerate(texts), (None, "no id " * 50), (None, "no id " * 50), (3, "one id, two texts " * 20)]
    got = cut_repeated_bytes(table(rows), "out", window, anchor, crowd)
    assert got.columns == [*table([]).columns, "out"]
    result = sorted((r.doc_id is None, r.doc_id, r.text or "", *r.out[:3], bytes(r.out.kept)) for r in got.collect() if r.doc_id is not None)
    expected = by_brute_force([t for _, t in rows], window)
    assert result == sorted((False, i, t or "", *e) for (i, t), e in zip(rows, expected, strict=True) if i is not None)
    assert [r.out.n_removed for r in got.where("doc_id is null").collect()] == [300, 300]


def test_empty_table(table):
    assert cut_repeated_bytes(table([]), "out").count() == 0


def test_suffixes_sort_like_their_bytes():
    random_ = np.random.default_rng(1)
    for letters, length in ((1, 8), (2, 11), (3, 40)):
        data = random_.integers(97, 97 + letters, 2000).astype(np.uint8)
        data[1200:1700] = data[100:600]
        starts = random_.permutation(2000 - length + 1)
        groups = random_.integers(0, 3, len(starts))
        keys = [(g, data[i : i + length].tobytes()) for i, g in zip(starts, groups, strict=True)]
        suffixes = Suffixes(data, length)
        assert [keys[i] for i in suffixes.sort(starts, groups)[0]] == sorted(keys)
        often = Counter(keys)
        assert suffixes.repeated(starts, groups).tolist() == [often[k] > 1 for k in keys]
