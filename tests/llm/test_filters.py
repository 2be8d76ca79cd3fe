import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sectorscope.llm.benchmark_leaks import LeakFinder, benchmark_leaks, without_leaks
from sectorscope.llm.fingerprints import fingerprint, fingerprint_documents, likeness, spot_signatures
from sectorscope.llm.quality import GOOD, class_prior, score_quality
from sectorscope.llm.shards import shard_documents
from sectorscope.llm.toxicity import toxic_documents, train_toxicity, without_toxic
from sectorscope.llm.urls import judge_urls, split_name
from tests.llm.conftest import words

ITEM = "Which of these rivers is the longest in Europe, and through which three capitals does it flow?"


def test_leaks_are_found_despite_small_edits(table, spark):
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, "short"), (1, ITEM)], "item_id long, text string")
    edited = ITEM.upper().replace(" ", "\n").replace("LONGEST", "LONGST")
    rows = [(1, f"é {ITEM} more"), (2, edited), (3, ITEM[:45]), (4, None), (5, ""), (6, "short"), (7, words(0, 9000) + ITEM)]
    docs = table(rows)
    leaks = {r.doc_id: r for r in benchmark_leaks(docs, benchmark).collect()}
    assert set(leaks) == {1, 2, 7} and leaks[2].edits == 1
    assert f"é {ITEM} more"[leaks[1].start : leaks[1].end] == ITEM[:-1]
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_within_the_edit_budget_are_never_missed():
    random.seed(2)
    item = "".join(random.choice("abcdefgh ") for _ in range(300))
    finder = LeakFinder([(1, item)])
    for _ in range(30):
        own = list(item)
        for at in random.sample(range(20, 280), 12):
            own[at] = random.choice(["", "z", own[at] + "z"])
        assert next(finder.find(pa.array(["x" * random.randrange(50) + "".join(own) + "y" * 9])))


def test_toxic_texts_go_and_others_stay(table, spark):
    random.seed(3)
    # Made-up insults stand in for real ones.
    rows = [(i, words(random.randrange(500), 60) + (f" blarg{'aeiou'[i % 5]} zorkin" if i % 4 == 0 else "")) for i in range(400)]
    rows += [(1000, None), (1001, ""), (None, words(0, 5) + " blarga zorkin"), (1002, words(0, 20000) + " zorkin")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = table(rows)
    toxic = {r.doc_id for r in toxic_documents(docs, labels).where("toxic").collect()}
    assert toxic == {i for i in range(400) if i % 4 == 0} | {None, 1002}
    left = without_toxic(docs, labels)
    assert left.columns == docs.columns and left.count() == len(rows) - len(toxic)


def test_learning_toxic_terms_takes_little_memory(table, spark):
    # Made-up words and insults.
    rows = [(i, words(i * 37 % 3000, 300) + " " + words(10000 + i * 60, 60) + " blarga zorkin" * (i % 4 == 0)) for i in range(4000)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(4000)], "doc_id long, toxic int")
    docs = table(rows)
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0]
    try:
        chain = train_toxicity(docs, labels)
        peak = tracemalloc.get_traced_memory()[1] - before
    finally:
        tracemalloc.stop()
    assert len(chain["toxic"].terms) and peak < 8 * sum(len(text) for _, text in rows)


def test_quality_parts_prose_from_junk(table, spark):
    random.seed(4)
    prose = [" ".join("".join(random.choices("aeionrst", k=random.randint(2, 9))) for _ in range(random.randint(20, 200))) + "." for _ in range(300)]
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! ")) for i, t in enumerate(prose)] + [(900, None), (901, ""), (None, "a")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(table(rows), labels).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= GOOD) == (i % 3 > 0) for i in range(150, 300)]
    assert sum(right) >= 0.95 * len(right)
    # Labels of bad texts aren't used.
    again = {r.doc_id: r.score for r in score_quality(table(rows), labels.where("quality = 1")).collect()}
    assert again == pytest.approx(scores)
    assert not [r for r in score_quality(table(rows), labels.limit(0)).collect() if r.score >= GOOD]
    assert score_quality(table([]), labels).count() == 0


def test_class_prior_is_the_share_of_good_texts():
    rng = np.random.default_rng(1)
    for share in (0.2, 0.5, 0.9):
        good = rng.random(20000) < share
        margins = np.round(rng.normal(np.where(good, 1, -1), 0.5), 2)
        trusted = good & (rng.random(20000) < 0.2)
        table = [(m, int((margins == m).sum()), int((margins[trusted] == m).sum())) for m in np.unique(margins)]
        assert abs(class_prior(table) - share) < 0.03
    assert class_prior([]) == class_prior([(0.1, 5, 0)]) == 0.5


def test_fingerprints_follow_the_overlap_of_texts(table):
    random.seed(6)
    common = "the of and to in is that for".split()
    texts = [" ".join(random.choice(common) if random.random() < 0.3 else f"w{random.randrange(9000)}" for _ in range(300)) for _ in range(40)]
    rows = [*enumerate(texts), (40, None), (41, ""), (42, "one"), (43, texts[0])]
    got = {r.doc_id: r for r in fingerprint_documents(table(rows)).collect()}
    assert len(got) == len(rows) and got[43].fingerprint == got[0].fingerprint and got[43].near_next == 1.0
    assert all(got[i].near_edited > 0.15 > got[i].near_next for i in range(39))
    a, b = (set(s.tolist()) for s in spot_signatures(pa.array([texts[1], texts[1][:900] + texts[2][900:]])))
    prints = [fingerprint(s) for s in spot_signatures(pa.array([texts[1], texts[1][:900] + texts[2][900:]]))]
    assert abs(likeness(*prints) - len(a & b) / len(a | b)) < 0.2
    assert fingerprint_documents(table([])).count() == 0
    assert fingerprint_documents(table([(1, "alone here")])).first().near_next == 1.0


def test_a_new_shard_only_takes_rows(table, spark):
    rows = [(i, "text") for i in range(2000)] + [(None, None), (7, "text"), (8, "é")]
    got = shard_documents(table(rows), [1.0] * 9 + [3.0]).collect()
    assert all(r.grown_shard in (r.shard, 10) for r in got)
    assert {r.size for r in got if r.doc_id == 8} == {20, 18}
    for shard in range(10):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    heavy = sum(r.shard == 9 for r in got) / len(got)
    assert 0.2 < heavy < 0.3
    assert shard_documents(table([]), [1.0] * 4).count() == 0


def test_rules_come_before_the_model(spark):
    urls = [
        "https://A.Example.net/en/1?x=/", "http://example.net/de", "http://x.org/fr/", "http://myorg/fr/", None, "no url", "http://",
        "http://casinowin.example.com/a", "http://win.example.com#://net/", "http://casinowin.example.com/a",
    ] + ["http://casino-win.example.com/"] * 5 + [f"http://good{'abcdefgh'[i % 8]}.example.com/" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "<title>casino win</title>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert (got[1].rule, got[1].verdict) == ("net/", "block") and got[2].rule == "org/fr/" and got[3].rule is None
    assert all((got[i].host, got[i].path) == ("", "") for i in (4, 5, 6))
    assert got[8].host == "win.example.com" and got[8].path == ""
    assert got[7].verdict == got[9].verdict == "block" and got[20].verdict == "allow"


def test_names_split_into_known_words():
    counts = {"cheap": 9, "pills": 8, "pill": 3, "heap": 5}
    assert split_name("cheappills", counts, 25) == ["cheap", "pills"]
    assert split_name("xqpills", counts, 25) == ["xq", "pills"] and split_name("", counts, 25) == []
