import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sectorscope.llm import rans
from sectorscope.llm.packing import SEQUENCE, ShardIndex, _documents_with_term, pack_documents, pack_shard
from sectorscope.llm.token_files import read_token_files, write_token_files
from sectorscope.llm.tokens import PieceTokenizer, vocabulary, worker_tokenizer
from tests.llm.conftest import WORD_VOCABULARY, words

ODD = ["", None, "a  b\t\tc\r\nd", " <|endoftext|> x<|startoftext|>y", "é ́a Σ İ É. “x”.” ,…", "I'm 's don't x'sa", "a≮ b\x01 日本.a🎉", "w1-2_z"]
PLAIN = Tokenizer.from_file(WORD_VOCABULARY)


def plain_ids(text, end):
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, end]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab Z'|<>.,-1é́ \n\x01日")), max_size=6))
def test_pieces_give_the_ids_of_whole_texts(texts):
    for rows, ids, at in PieceTokenizer(vocabulary(WORD_VOCABULARY)).encode(pa.array(texts, pa.string()), 7):
        for i, text in enumerate(texts[rows]):
            assert ids[at[i] : at[i + 1]].tolist() == plain_ids(text, 7)


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000, 2 * rans.LANES * rans.STEPS + 77])
def test_coding_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.2, n) % 60000).astype(np.uint32)
    table = rans.FrequencyTable.from_counts(*np.unique(ids, return_counts=True))
    stream, checkpoints = rans.encode(ids, table) if n else (b"", b"")
    assert np.array_equal(rans.decode(stream, checkpoints, n, table), ids)


def test_token_files_round_trip(table, scratch):
    rows = [(i * 7 % 11, t) for i, t in enumerate([*ODD, words(0, 3000)])] + [(None, "no id"), (50, "twice"), (50, "twice")]
    docs = table(rows)
    write_token_files(docs, f"{scratch}/tokens", WORD_VOCABULARY, 2)
    got = sorted(read_token_files(docs.sparkSession, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    at = 0
    for row, (doc, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = plain_ids(text, 2)
        assert (row.doc_id, row.start, row.n_tokens) == (doc, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)


def test_damaged_blocks_are_noticed(table, scratch):
    docs = table([(1, words(0, 200))])
    write_token_files(docs, f"{scratch}/good", WORD_VOCABULARY, 2)
    spark = docs.sparkSession
    blocks = spark.read.parquet(f"{scratch}/good/blocks")
    # Deliberately damaged for this test: the checksum no longer fits the ids.
    blocks.withColumn("checksum", blocks["checksum"] + 1).write.parquet(f"{scratch}/bad/blocks")
    spark.read.parquet(f"{scratch}/good/frequencies").write.parquet(f"{scratch}/bad/frequencies")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, f"{scratch}/bad").collect()


def test_every_id_is_packed_once_without_padding(table):
    rows = [*enumerate([*ODD, words(0, 2500), *(words(i, 90) for i in range(40))]), (3, "again"), (None, "no id")]
    pieces = pack_documents(table(rows), WORD_VOCABULARY, 1).collect()
    sequences, total = defaultdict(list), 0
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        total += p.length
        if p.doc_id not in (None, 3):
            ids = np.array(plain_ids(dict(rows)[p.doc_id], 1), "<u4")
            assert p.doc_tokens == len(ids) and zlib.crc32(p.ids) == zlib.crc32(ids[p.start : p.start + p.length])
    assert total == sum(len(plain_ids(t, 1)) for _, t in rows)
    for own in sequences.values():
        size = sum(n for _, n in own)
        assert size <= SEQUENCE and size & (size - 1) == 0
        assert [o for o, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))])[:-1].tolist()
    assert pack_documents(table([]), WORD_VOCABULARY, 1).count() == 0


def test_neighbours_of_the_seed_come_first():
    # Three subjects with terms of their own; each sequence holds two texts.
    texts = [np.arange(1024) % 50 + 100 * (i % 3) for i in range(6)]
    pieces = pack_shard(texts, np.ones(300, np.float32))
    partners = defaultdict(set)
    for text, _, _, sequence, _ in pieces:
        partners[sequence].add(text % 3)
    assert all(len(subjects) == 1 for subjects in partners.values())


def test_every_term_of_a_seed_counts():
    # The first text shares its 40 rarest terms with none, and 20 others with the last text only.
    texts = [np.arange(60), np.arange(100, 160), np.arange(200, 260), np.arange(40, 100)]
    rarity = np.where(np.arange(300) < 40, 5, 1).astype(np.float32)
    assert ShardIndex(texts, rarity).nearest(0, np.array([True, False, False, False])).tolist() == [3, 1, 2]


def test_related_texts_share_a_shard(table):
    subjects = ["red green blue yellow", "bread cheese apple soup", "river mountain lake forest", "piano violin drum flute"]
    rows = [(i, " ".join(subjects[i % 4].split()[(i + j * j) % 4] for j in range(100))) for i in range(200)]
    shards = defaultdict(set)
    for p in pack_documents(table(rows), WORD_VOCABULARY, 1, 6000).collect():
        shards[p.sequence_id >> 32].add(p.doc_id % 4)
    assert len(shards) >= 4 and all(len(own) == 1 for own in shards.values())


def test_no_shard_exceeds_its_limit(table):
    rows = [(i, words(i % 7 * 100, 20 + i % 50)) for i in range(300)] + [(i, "the same text " * 20) for i in range(300, 700)]
    sizes = defaultdict(int)
    for p in pack_documents(table(rows), WORD_VOCABULARY, 1, 5000).collect():
        sizes[p.sequence_id >> 32] += p.length
    assert sum(sizes.values()) == sum(len(plain_ids(t, 1)) for _, t in rows)
    assert len(sizes) > 10 and max(sizes.values()) <= 5000


def test_indexing_a_shard_takes_few_bytes_for_each_id():
    random = np.random.default_rng(1)
    texts = [(random.zipf(1.3, 500) % 50000).astype("<u2") for _ in range(2000)]
    tracemalloc.start()
    try:
        ShardIndex(texts, np.ones(50000, np.float32))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 25 * sum(len(t) for t in texts)


def test_workers_keep_no_tokenizer_once_texts_are_encoded():
    worker_tokenizer(vocabulary(WORD_VOCABULARY))
    ids = pa.RecordBatch.from_pydict({"width": [2], "ids": [np.array([5, 5, 9], "<u2").tobytes()]})
    counted = [b.to_pydict() for b in _documents_with_term(iter([ids]))]
    assert counted == [{"id": [5, 9], "docs": [1, 1]}]
    assert worker_tokenizer.cache_info().currsize == 0
