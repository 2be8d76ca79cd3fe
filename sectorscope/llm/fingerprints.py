"""Document fingerprints from spot signatures.

Common words occur in running text everywhere, and much less in menus, lists and other page furniture.
Each common word is an anchor, and the content words after it form a chain; the hashes of all chains are
the text's signature set. A change to a text only touches the chains around it. A fingerprint keeps
the size of the set and its smallest hashes, so it stays short for long texts and still gives the
similarity of two sets. Sets are filed by length: if two lengths differ so much that the sets can't
be similar, their hashes aren't compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorscope.llm.hashing import ALNUM, run_hashes, split_words
from sectorscope.llm.tables import read_text_table, texts_of

#: Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from in is it not of on or that the this to was with
als auf das dem den der des die ein eine für ist mit nicht sich und von zu
au avec dans du elle en est et il la le les par pas pour que qui sur un une
al como con de del el es las lo los más no para por se su una y
""".split()
#: One in so many other words, chosen by hash, is an anchor too, for texts that have few common words.
SPARE = 8
CHAIN = 3
#: So many first words of a text are signatures too, as short texts have few chains.
FIRST_WORDS = 48
#: Hashes kept of a set. Sets up to this size are compared exactly, larger ones within about 0.06.
KEPT = 64
#: Similarities that can't exceed this by length alone count as 0.
FLOOR = 0.1


def _hashes_of(words: list[str]) -> np.ndarray:
    return np.unique(next(split_words(pa.array([" ".join(words)]), lower=True, kinds=ALNUM)).hashes)


def spot_signatures(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct signatures of each text.

    Case of A-Z and ASCII punctuation don't count. A text's chains and its first words are signatures at every length, so
    a text stays like itself when words are added. A text without words has none.
    """
    anchors = _hashes_of(ANCHORS)
    for words in split_words(column, lower=True, kinds=ALNUM):
        at = np.minimum(np.searchsorted(anchors, words.hashes), len(anchors) - 1)
        common = (anchors[at] == words.hashes) | (words.hashes % np.uint64(SPARE) == 0)
        content, spots = np.flatnonzero(~common), np.flatnonzero(common)
        first = np.searchsorted(content, spots)
        text = np.searchsorted(words.first, spots, "right") - 1
        last = np.append(content, np.full(CHAIN, len(common)))[first + CHAIN - 1]
        whole = last < words.first[text + 1]
        spots, first = spots[whole], first[whole]
        chains = run_hashes(words.hashes[content], first, first + CHAIN) ^ words.hashes[spots]
        bounds = np.searchsorted(spots, words.first)
        for a, b, start, end in zip(bounds[:-1], bounds[1:], words.first[:-1], words.first[1:], strict=True):
            yield np.unique(np.concatenate([chains[a:b], words.hashes[start : min(end, start + FIRST_WORDS)]]))


def fingerprint(signatures: np.ndarray) -> str:
    """The set's size, then its smallest hashes, 32 bits of each, in hexadecimal."""
    return f"{len(signatures):x}:" + (signatures[:KEPT] >> np.uint64(32)).astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Jaccard similarity of the sets behind two fingerprints; two empty sets are alike."""
    (size_a, low_a), (size_b, low_b) = (x.split(":") for x in (a, b))
    if low_a == low_b and size_a == size_b:
        return 1.0
    small, large = sorted((int(size_a, 16), int(size_b, 16)))
    if small < FLOOR * large:
        return 0.0
    one, two = (np.unique(np.frombuffer(bytes.fromhex(x), ">u4")) for x in (low_a, low_b))
    both = np.union1d(one, two)
    # The smallest hashes of the union are a fair sample of it, if neither fingerprint ends before them.
    if large > KEPT:
        both = both[:KEPT]
    shared = np.isin(both, one) & np.isin(both, two)
    return float(min(shared.mean(), small / large))


def _compare(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprints of each text and of its edited form, whose second half comes from the text after it."""
    halves = [len(t) // 2 for t in texts]
    edited = [t[: len(t) - h] + n[:h] for t, n, h in zip(texts, following, halves, strict=True)]
    after = texts[1:] + following[-1:]
    same = after == following  # in order, so each following text is fingerprinted once
    every = [*texts, following[-1]] if same else [*texts, *following]
    prints = [fingerprint(s) for s in spot_signatures(pa.array(every, pa.string()))]
    own, behind = prints[: len(texts)], prints[1:] if same else prints[len(texts) :]
    changed = [fingerprint(s) for s in spot_signatures(pa.array(edited, pa.string()))]
    return pa.RecordBatch.from_pydict({
        "doc_id": ids,
        "n_chars": [len(t) for t in texts],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": own,
        "edited_fingerprint": changed,
        "near_edited": [likeness(a, b) for a, b in zip(own, changed, strict=True)],
        "near_next": [likeness(a, b) for a, b in zip(own, behind, strict=True)],
    })


def _within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a partition with the one after it; the last one is left to :func:`_ends`."""
    ids, texts = None, []
    for batch in batches:
        ids = batch.column("doc_id") if ids is None else pa.concat_arrays([ids, batch.column("doc_id")])
        texts += [t or "" for t in batch.column("text").to_pylist()]
        if len(texts) > 1:
            yield _compare(ids[:-1], texts[:-1], texts[1:])
        ids, texts = ids[-1:], texts[-1:]


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = batch.slice(0, 1) if first is None else first
            last = batch.slice(batch.num_rows - 1, 1)
    if first is not None:
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "first_text": first.column("text").fill_null(""),
            "doc_id": last.column("doc_id"),
            "text": last.column("text").fill_null(""),
        })


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _compare(batch.column("doc_id"), *(batch.column(n).to_pylist() for n in ("text", "following")))


def _range_of(column: Column, bounds: list, first: int = 0) -> Column:
    """How many of the sorted ``bounds`` are at or below a value, by binary search; 0 for null."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    above = _range_of(column, bounds[middle + 1 :], first + middle + 1)
    return F.when(column >= F.lit(bounds[middle]), above).otherwise(_range_of(column, bounds[:middle], first))


def _bounds(docs: DataFrame, parts: int) -> list:
    """Ids that cut ``docs`` into about equal ranges, from a sample of a hundred ids for each."""
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull())
    sample = sorted(row[0] for row in ids.sample(min(1.0, 100 * parts / max(ids.count(), 1)), seed=1).collect())
    return sorted({sample[len(sample) * i // parts] for i in range(1, parts)}) if sample else []


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and how far they tell an edit from another text.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``. The
    edited text has its second half replaced by the start of the next document in ascending ``doc_id``
    order; after the last comes the first. Null texts count as empty. Rows without an id come first, and
    rows that share one follow each other in any order.
    """
    kind = dict(docs.dtypes)["doc_id"]
    # Both branches below read the rows in this order. It depends on the rows alone, so they agree even if Spark sorts twice.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = _range_of(F.col("doc_id"), _bounds(docs, parts))
    ordered = texts_of(docs).repartitionById(parts, place).sortWithinPartitions("doc_id", "text")
    columns = (
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    # One row for each partition: its last text meets the first of the next partition.
    ends = ordered.mapInArrow(_ends, f"part int, first_text string, doc_id {kind}, text string")
    by_part = Window.orderBy("part")
    everything = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("first_text").over(by_part), F.first("first_text").over(everything))
    joints = ends.select("doc_id", "text", following.alias("following"))
    return ordered.mapInArrow(_within, columns).union(joints.mapInArrow(_across, columns))


def fingerprints_query(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and their likeness."""
    return fingerprint_documents(read_text_table(spark, root, "documents"))
