import hashlib

import pyarrow as pa
import pytest

from sectorscope.llm.fingerprints import fingerprint, fingerprint_documents, likeness, spot_signatures
from tests.llm.conftest import words


def alike(a, b):
    return likeness(*(fingerprint(s) for s in spot_signatures(pa.array([a, b]))))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_every_text_meets_the_next_one(spark, table, reuse):
    rows = [(i * i % 331, f"ü{i} " * (i % 9) + words(i, i % 60)) for i in range(150)]
    rows = [*{i: (i, t) for i, t in rows}.values(), (400, None), (401, ""), (402, "x")]
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = fingerprint_documents(table(rows)).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    texts = [(i, t or "") for i, t in sorted(rows, key=lambda r: r[0])]
    expected = []
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        expected.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), alike(text, edited), alike(text, after)))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256, r.near_edited, r.near_next) for r in got) == expected


def test_likeness_has_no_jump_at_any_length():
    text = "the red house of my aunt is near a river and " * 12
    every = [" ".join(f"{w}{i // 10}" for i, w in enumerate(text.split()[:n])) for n in range(10, 120)]
    assert min(alike(a, b) for a, b in zip(every, every[3:], strict=False)) > 0.5
    assert alike(words(0, 50), words(0, 47)) > 0.8 and alike(words(0, 50), words(500, 50)) == 0
