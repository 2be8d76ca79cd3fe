"""Near-duplicate texts by a chosen-path set similarity join.

A text is the set of its word shingles. Each of several independent trees branches the documents by
the smallest shingle under a hash function of that tree and level, so two sets of similarity s stay
together on one level with probability s. Small nodes are compared exhaustively. The documents of larger
ones go on to new trees that are one level deeper. Deeper trees part more pairs, so there are more of
them, and at any depth even pairs at the threshold meet in one with near certainty.

* Equal sets count as one; only the first document of each goes on.
* First, every document is compared with one central document of its nodes. That joins almost all of a
  large group of near copies with one link each.
* Nodes whose documents are then all in one component are done. In the others, the documents
  outside the largest component are compared with everyone, in blocks of bounded size. So a
  component of any size takes part without all its pairs, and none of its documents is left out.
  Components that this links are one when larger nodes are looked at again.
* Signatures only choose which pairs to look at. Every link is confirmed on the full sets. Blocks return
  the links that join components, never their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sectorscope.llm.components import connected_components
from sectorscope.llm.hashing import Words, mix, run_hashes, split_words
from sectorscope.llm.tables import read_text_table, rows_with_ids, texts_of, written

TREES = 16
LEVELS = 8
#: Levels after which nodes are first looked at. At 0.8, a pair is together in one of 16 trees with
#: probability 1 - (1 - 0.8**3)**16, or 0.99999.
FIRST_LEVEL = 3
#: Trees of each deeper level. They draw their hash functions from the same 128, and as many are needed
#: for a pair at 0.8 to be together in one of them with probability 0.99999, as on the first level.
DEEPER_TREES = {4: 30, 5: 44, 6: 64, 7: 95, 8: 142}
#: Documents of a node on either side of one block of comparisons.
BLOCK = 1024
#: Pairs whose signatures are compared at once.
PAIRS = 1 << 14
#: Trees in which a document must meet a central one to be compared with it first. Similar pairs meet in 6 or more
#: on average; those that meet in fewer are found with all others.
STAR_MEETINGS = 4
#: Shingles of the full sets that are compared in one task at a time, twice.
GROUP_SHINGLES = 1_000_000
#: Similarity is estimated from all 128 smallest hashes with a deviation of 0.035 at 0.8; pairs
#: estimated at this much below the threshold are still looked at.
MARGIN = 0.16

_SEEDS = np.random.default_rng(11).integers(1, 1 << 32, (TREES * LEVELS, 2), dtype=np.uint64).astype(np.uint32) | 1


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and each text's first one; shorter texts are one run as a whole."""
    at, _ = words.windows(size)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    starts = np.concatenate([at, words.first[short]])
    ends = np.concatenate([at + size, words.first[short + 1]])
    order = np.argsort(starts, kind="stable") if len(short) else slice(None)
    hashes = run_hashes(words.hashes, starts, ends)[order]
    return hashes, np.searchsorted(starts[order], words.first)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z in lower case."""
    for words in split_words(column, lower=True):
        hashes, first = _shingles(words, size)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(hashes[a:b])


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column("text"), lower=True):
            hashes, first = _shingles(words, size)
            sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            every = np.concatenate([*sets, np.zeros(0, np.uint64)])
            at = np.cumsum(sizes)[filled] - sizes[filled]
            low = np.zeros((len(sets), len(_SEEDS)), np.uint32)
            sums = np.zeros((2, len(sets)), np.uint64)
            if len(filled):
                short = (every >> np.uint64(32)).astype(np.uint32)
                for i, (factor, shift) in enumerate(_SEEDS):
                    low[filled, i] = np.minimum.reduceat(short * factor + shift, at)
                sums[0, filled], sums[1, filled] = np.add.reduceat(every, at), np.add.reduceat(mix(every), at)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id")[words.rows],
                "n_shingles": sizes.astype(np.int64),
                "set_a": sums[0].view(np.int64),
                "set_b": sums[1].view(np.int64),
                "low": pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1, dtype=np.int32) * len(_SEEDS), low.reshape(-1).view(np.int32)
                ),
            })


def _jaccard(size: int):
    @arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(shingle_sets(a, size), shingle_sets(b, size), strict=True):
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(both / max(len(x) + len(y) - both, 1))
        return pa.array(out, pa.float64())

    return of


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Those of ``pairs (a, b)`` whose full shingle sets are similar enough."""
    pairs = written(pairs)
    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    few = written(rows_with_ids(texts, ids))
    a, b = (few.select(F.col("doc_id").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    checked = pairs.join(a, "a").join(b, "b").withColumn("jaccard", _jaccard(size)("text_a", "text_b"))
    # Multiplied out, since 0.8 itself has no exact binary form.
    return written(checked.where(F.col("jaccard") >= threshold - 1e-12).select("a", "b"))


def _trees(level: int) -> list[list[int]]:
    """The functions whose smallest hashes name a document's node, for each tree of a level."""
    if level not in DEEPER_TREES:
        return [list(range(t * LEVELS, t * LEVELS + level)) for t in range(TREES)]
    draw = np.random.default_rng(level)
    return [sorted(draw.choice(len(_SEEDS), level, replace=False).tolist()) for _ in range(DEEPER_TREES[level])]


def _nodes(trees: list[list[int]]) -> Column:
    """The document's node in each tree."""
    functions = F.expr(f"array({', '.join(f'array({str(own)[1:-1]})' for own in trees)})")
    return F.transform(functions, lambda own: F.xxhash64(own, F.transform(own, lambda at: F.get("low", at))))


def _stars(sets: DataFrame) -> DataFrame:
    """One promising partner for each document: ``a, b``.

    A text with few edits shares more nodes than its heavily edited copies do, and is similar to more of them.
    So the centre of a node is the document that meets most others in all its nodes.
    """
    trees = [list(range(t * LEVELS, t * LEVELS + FIRST_LEVEL + 1)) for t in range(TREES)]
    nodes = sets.select("doc_id", F.explode(_nodes(trees)).alias("node"))
    crowds = nodes.groupBy("node").agg(F.count("*").alias("docs")).where("docs > 1")
    shared = written(nodes.join(crowds, "node"))
    met = shared.groupBy("doc_id").agg(F.sum("docs").alias("met"))
    centres = shared.join(met, "doc_id").groupBy("node").agg(F.max(F.struct("met", "doc_id")).alias("centre"))
    meetings = shared.join(centres, "node").where("doc_id != centre.doc_id").groupBy(
        F.col("doc_id").alias("a"), F.col("centre.doc_id").alias("b")).agg(F.count("*").alias("times"))
    return meetings.where(F.col("times") >= STAR_MEETINGS).groupBy("a").agg(F.max(F.struct("times", "b")).alias("best")).select("a", "best.b")


def _similar_looking(
    batches: Iterator[pa.RecordBatch], trees: list[list[int]], threshold: float, most: int
) -> Iterator[pa.RecordBatch]:
    """Documents of each block with the partners that they must be compared with on full sets.

    A pair counts in the first tree where it meets. Documents that are compared together form a ``set_group`` with at most
    ``2 * most`` shingles, or two documents.
    """
    for batch in batches:
        out = {"set_group": [], "doc_id": [], "component": [], "partners": []}
        lists = batch.column("docs")
        rows = lists.flatten()
        ids, components, sizes, own = (rows.field(n) for n in ("doc_id", "component", "n_shingles", "own"))
        kind = components.dictionary_encode().indices.to_numpy()
        sizes, own = sizes.to_numpy(), own.to_numpy()
        sketches = rows.field("sketch").flatten().to_numpy().reshape(-1, len(_SEEDS))
        ends = np.cumsum(lists.value_lengths().to_numpy())
        keys = zip(*(batch.column(n).to_pylist() for n in ("tree", "node", "i", "j")), strict=True)
        for end, count, (tree, node, i, j) in zip(ends, np.diff(ends, prepend=0), keys, strict=True):
            at = slice(end - count, end)
            size, side = sizes[at], own[at]
            a, b = np.triu_indices(count, 1)
            look = (kind[at][a] != kind[at][b]) & (np.minimum(size[a], size[b]) >= threshold * np.maximum(size[a], size[b]))
            if i != j:
                look &= side[a] != side[b]
            a, b = a[look], b[look]
            if not len(a):
                continue
            own_sketches, alike, look = sketches[at], np.zeros(len(a), np.int64), np.zeros(len(a), bool)
            for some in (slice(first, first + PAIRS) for first in range(0, len(a), PAIRS)):
                same = own_sketches[a[some]] == own_sketches[b[some]]
                alike[some] = same.sum(1)
                look[some] = alike[some] >= (threshold - MARGIN) * len(_SEEDS)
                for earlier in trees[:tree]:
                    look[some] &= ~same[:, earlier].all(1)
            order = np.flatnonzero(look)
            order = order[np.argsort(-alike[order], kind="stable")]
            a, b = a[order], b[order]
            part = np.zeros(count, np.int64)
            involved = np.unique(np.concatenate([a, b]))
            part[involved] = np.cumsum(size[involved]) // most
            for p, q in sorted(set(zip(part[a].tolist(), part[b].tolist(), strict=True))):
                here = (part[a] == p) & (part[b] == q)
                partners = {}
                for x, y in zip(a[here].tolist(), b[here].tolist(), strict=True):
                    partners.setdefault(x, []).append(y)
                    partners.setdefault(y, [])
                for x, others in partners.items():
                    out["set_group"].append(f"{node}/{i}/{j}/{p}/{q}")
                    out["doc_id"].append(at.start + x)
                    out["partners"].append(at.start + np.array(others, np.int64))
        taken = np.array(out["doc_id"], np.int64)
        first = np.cumsum([0, *map(len, out["partners"])]).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "set_group": pa.array(out["set_group"], pa.string()),
            "doc_id": ids.take(pa.array(taken)),
            "component": components.take(pa.array(taken)),
            "partners": pa.ListArray.from_arrays(first, ids.take(pa.array(np.concatenate([*out["partners"], np.zeros(0, np.int64)])))),
        })


def _links_within(group: pa.Table, threshold: float) -> pa.Table:
    """Pairs of components with a link that full sets confirm; those that earlier links have joined are left out."""
    ids = group["doc_id"].to_pylist()
    sets = dict(zip(ids, (s.values.to_numpy() for s in group["shingles"]), strict=True))
    component = dict(zip(ids, group["component"].to_pylist(), strict=True))
    joined = {c: c for c in component.values()}

    def top(c):
        while joined[c] != c:
            c = joined[c] = joined[joined[c]]
        return c

    a, b = [], []
    for x, partners in zip(ids, group["partners"].to_pylist(), strict=True):
        for y in partners:
            p, q = top(component[x]), top(component[y])
            if p != q:
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                # Multiplied out, since 0.8 itself has no exact binary form.
                if both >= (threshold - 1e-12) * (len(sets[x]) + len(sets[y]) - both):
                    joined[p] = q
                    a.append(component[x])
                    b.append(component[y])
    kind = group.schema.field("doc_id").type
    return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind)})


def _compared(blocks: DataFrame, texts: DataFrame, trees: list[list[int]], size: int, threshold: float) -> DataFrame:
    """Components ``a, b`` with a confirmed link between documents of the same block."""
    kind = dict(texts.dtypes)["doc_id"]
    alike = written(blocks.mapInArrow(
        lambda it: _similar_looking(it, trees, threshold, GROUP_SHINGLES),
        f"set_group string, doc_id {kind}, component {kind}, partners array<{kind}>",
    ))

    @arrow_udf("array<long>")
    def shingles(text: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(text, size)], pa.list_(pa.int64()))

    few = rows_with_ids(texts, written(alike.select("doc_id").distinct()))
    full = written(few.select("doc_id", shingles("text").alias("shingles")))
    return written(alike.join(full, "doc_id").groupBy("set_group").applyInArrow(
        lambda group: _links_within(group, threshold), f"a {kind}, b {kind}").distinct())


def _remaining_links(sets: DataFrame, components: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Pairs of linked components, from comparing all documents that meet in a node.

    The links of one level join components before the next, so what is joined already isn't compared again.
    """
    # Half of each hash is enough to tell whether two are equal.
    sketch = F.transform("low", lambda x: (x.bitwiseAND(F.lit(0xFFFF)) - 0x8000).cast("short"))
    docs = written(
        sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", "low", sketch.alias("sketch"), F.coalesce("component", "doc_id").alias("component"))
    )
    found = None
    for level in range(FIRST_LEVEL, LEVELS + 1):
        trees = _trees(level)
        waiting = docs.select("doc_id", "component", F.posexplode(_nodes(trees)).alias("tree", "node"))
        parts = waiting.groupBy("node", "component").agg(F.count("*").alias("docs"))
        nodes = written(parts.groupBy("node").agg(
            F.max(F.struct("docs", "component")).alias("main"), F.sum("docs").alias("docs"), F.count("*").alias("parts")
        ).where("parts > 1").select("node", F.col("main.component").alias("main"), F.col("main.docs").alias("inside"),
                                    (F.col("docs") - F.col("main.docs")).alias("outside")))
        ready = nodes if level == LEVELS else nodes.where(F.col("outside") <= BLOCK)
        # Parts 0 to `outer` - 1 hold the documents outside the largest component, the others those inside. Each block
        # compares two parts, or one part with itself. A small node is one part.
        small = F.col("inside") + F.col("outside") <= BLOCK
        outer, inner = (F.ceil(F.col(n) / BLOCK).cast("int") for n in ("outside", "inside"))
        rows = waiting.join(ready, "node").select(
            "tree", "node", "doc_id", (~small & (F.col("component") == F.col("main"))).alias("is_main"),
            F.when(small, 1).otherwise(outer).alias("outer"), F.when(small, 0).otherwise(inner).alias("inner"))
        deal = F.xxhash64("doc_id", "node")
        own = F.when(F.col("is_main"), F.col("outer") + F.pmod(deal, "inner")).otherwise(F.pmod(deal, "outer")).cast("int")
        others = F.sequence(F.lit(0), F.col("outer") - 1 + F.when(F.col("is_main"), 0).otherwise(F.col("inner")))
        rows = rows.withColumn("own", own).withColumn("other", F.explode(others))
        blocks = rows.join(docs.select("doc_id", "component", "n_shingles", "sketch"), "doc_id").groupBy(
            "tree", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
        ).agg(F.collect_list(F.struct("doc_id", "component", "n_shingles", "own", "sketch")).alias("docs")).where(F.size("docs") > 1)
        links = _compared(blocks, texts, trees, size, threshold)
        found = links if found is None else found.union(links)
        crowded = written(nodes.where(F.col("outside") > BLOCK).select("node"))
        if level == LEVELS or crowded.isEmpty():
            break
        joined = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("now"))
        docs = written(
            docs.join(waiting.join(crowded, "node").select("doc_id").distinct(), "doc_id").join(joined, "component", "left")
            .withColumn("component", F.coalesce("now", "component")).drop("now")
        )
    return found


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups of near-duplicate texts: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their shingle sets have a Jaccard similarity of ``threshold`` or more;
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that document. A text
    with fewer words than a shingle is one shingle as a whole. Null and blank texts have no shingles
    and are linked with nothing. Rows without an id are left out; rows that share an id are alike.
    """
    texts = texts_of(docs).where(F.col("doc_id").isNotNull())
    id_type = dict(docs.dtypes)["doc_id"]
    every = written(texts.mapInArrow(
        lambda it: _signatures(it, shingle_words),
        f"doc_id {id_type}, n_shingles long, set_a long, set_b long, low array<int>",
    ))
    key = ["n_shingles", "set_a", "set_b"]
    sets = written(every.where("n_shingles > 0").groupBy(*key).agg(F.min(F.struct("doc_id", "low")).alias("first")).select(
        *key, "first.*"))

    links = _confirmed(_stars(sets), texts, shingle_words, threshold)
    more = _remaining_links(sets, connected_components(links), texts, shingle_words, threshold)
    components = connected_components(links.union(more)).select(F.col("node").alias("first_id"), "component")

    named = sets.select(*key, F.col("doc_id").alias("first_id")).join(components, "first_id", "left").select(
        *key, F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return every.drop("low").join(named, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; all columns stay.

    Blank texts and rows without an id stay. Of rows that share an id, one stays.
    """
    groups = written(near_duplicates(docs, shingle_words, threshold).select("doc_id", "kept"))
    left = rows_with_ids(docs, written(groups.where("not kept").select("doc_id").distinct()), "left_anti")
    if groups.groupBy("doc_id").count().where("count > 1").isEmpty():
        return left
    named = left.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return named.union(left.where(F.col("doc_id").isNull()))


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on pairs of neighbouring words."""
    return near_duplicates(read_text_table(spark, root, "documents"), shingle_words=2)
