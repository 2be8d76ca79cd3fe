"""Ranked lexical search with an index stratified by document length.

A document's length enters its score only through a small whole number, its normaliser. Documents with one
normaliser form a stratum, and a stratum's postings of a term are ordered by how often it occurs. All
documents with the same stratum, term and count share one impact, which is computed once. The largest
impacts of a query's terms bound every score in a stratum, so strata are visited from the highest bound
down, until none of the rest can reach the best ``k``.

Spark deals documents to tasks by normaliser, splitting large strata; each task indexes its documents a batch at a
time and returns the best for each query, and a window function ranks those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorscope.llm.hashing import ALNUM, split_words
from sectorscope.llm.tables import read_text_table, texts_of, written

BEST = 50
#: Characters of query text that are searched for at a time, about.
QUERY_CHARACTERS = 4_000_000


def _terms(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For some texts at a time: which they are, and the text and hash of each of their terms."""
    for words in split_words(column, lower=True, kinds=ALNUM):
        yield words.rows, np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)), words.hashes


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the given ranges, one range after the other."""
    size = ends - starts
    return np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and how often it has those of the vocabulary."""
    for batch in batches:
        for rows, text, terms in _terms(batch.column("text")):
            n = rows.stop - rows.start
            term = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            known = vocabulary[term] == terms
            pairs, times = np.unique(text[known] * len(vocabulary) + term[known], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(n + 1) * len(vocabulary)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(rows.start, n),
                    pa.array(np.bincount(text, minlength=n)),
                    pa.ListArray.from_arrays(offsets, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
                ],
                ["doc_id", "length", "terms", "times"],
            )


class StratifiedIndex:
    """Postings of some documents, by term, normaliser and count."""

    def __init__(self, normaliser: np.ndarray, terms: pa.ListArray, times: pa.ListArray, n_terms: int):
        strata, self._stratum = np.unique(normaliser, return_inverse=True)
        doc = np.repeat(np.arange(len(normaliser)), np.diff(terms.offsets.to_numpy()))
        term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        order = np.lexsort((-tf, self._stratum[doc], term))
        self._docs, term, tf = doc[order], term[order], tf[order]
        stratum = self._stratum[self._docs]
        new_stratum = np.ones(len(order), bool)
        new_stratum[1:] = (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1])
        new = new_stratum.copy()
        new[1:] |= tf[1:] != tf[:-1]
        # A run of postings has one term, stratum and count, and so one impact.
        run = np.flatnonzero(new)
        self._run_ends = np.append(run, len(order))
        self._run_stratum, tf = stratum[run], tf[run]
        self._impact = 1_000_000_000 * tf // (1000 * tf + 20 * strata[self._run_stratum])
        self._term_runs = np.searchsorted(term[run], np.arange(n_terms + 1))
        # The first run of a term in a stratum has its largest impact there.
        self._top = np.flatnonzero(new_stratum[run])
        self._term_tops = np.searchsorted(self._top, self._term_runs)
        self._sizes = np.bincount(self._stratum, minlength=len(strata))

    def _weighted(self, runs: np.ndarray, per_term: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.repeat(weights, per_term) * self._impact[runs]

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The highest score that a document of each stratum can have."""
        first, last = self._term_tops[terms], self._term_tops[terms + 1]
        runs = self._top[_ranges(first, last)]
        return np.bincount(self._run_stratum[runs], self._weighted(runs, last - first, weights), len(self._sizes))

    def scores(self, terms: np.ndarray, weights: np.ndarray, strata: np.ndarray) -> np.ndarray:
        """Scores of all documents in the marked strata; others have 0."""
        first, last = self._term_runs[terms], self._term_runs[terms + 1]
        runs = _ranges(first, last)
        impact = self._weighted(runs, last - first, weights)
        here = strata[self._run_stratum[runs]]
        runs, impact = runs[here], impact[here]
        first, last = self._run_ends[runs], self._run_ends[runs + 1]
        return np.bincount(self._docs[_ranges(first, last)], np.repeat(impact, last - first), len(self._stratum))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents with a score of ``least`` or more, and their scores; ``place`` settles ties."""
        bounds = self.bounds(terms, weights)
        order = np.argsort(-bounds, kind="stable")
        reached = np.cumsum(self._sizes[order])
        scores, done, goal = np.zeros(len(self._stratum)), 0, 4 * k
        while done < len(order) and bounds[order[done]] >= least:
            stop = max(done + 1, int(np.searchsorted(reached, goal)))
            stop = min(stop, int(np.searchsorted(-bounds[order], -least, "right")))
            visit = np.zeros(len(order), bool)
            visit[order[done:stop]] = True
            scores += self.scores(terms, weights, visit)
            done, goal = stop, 4 * goal
            if len(scores) >= k:
                least = max(least, np.partition(scores, -k)[-k])
        found = np.flatnonzero(scores >= least)
        found = found[np.lexsort((place[found], -scores[found]))][:k]
        return found, scores[found].astype(np.int64)


def _search(
    batches: Iterator[pa.RecordBatch], items: pa.Array, queries: list[np.ndarray], weights: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    least = np.ones(len(queries))
    for batch in batches:
        ids = batch.column("doc_id")
        place = np.empty(len(ids), np.int64)
        place[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
        index = StratifiedIndex(
            batch.column("normaliser").to_numpy(), batch.column("terms"), batch.column("times"), len(weights)
        )
        found = [index.best(terms, weights[terms], k, least[i], place) for i, terms in enumerate(queries)]
        for i, (_, scores) in enumerate(found):
            if len(scores) == k:
                least[i] = scores[-1]
        item = np.repeat(np.arange(len(queries)), [len(docs) for docs, _ in found])
        docs, scores = (np.concatenate(part) for part in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([items.take(pa.array(item)), ids.take(pa.array(docs)), pa.array(scores)], ["item_id", "doc_id", "score"])


def _queries(queries: pa.Table) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """Item ids, the sorted hashes of all their terms, and for each item the places of its terms there."""
    coded = queries.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
    item, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for rows, text, terms in _terms(queries.column("text").combine_chunks()):
        item.append(coded.indices.to_numpy()[rows][text])
        hashes.append(terms)
    vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs = np.unique(np.concatenate(item) * max(len(vocabulary), 1) + term)
    cuts = np.searchsorted(pairs, np.arange(1, len(coded.dictionary)) * len(vocabulary))
    return coded.dictionary, vocabulary, np.split(pairs % max(len(vocabulary), 1), cuts)


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents for each item of ``queries (item_id, text)``: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of any other characters beyond ASCII; only A-Z are lower-cased.
    With N documents that have terms, df of them with a term, and a mean length of L / N terms, a term
    weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms has the normaliser
    ``m = 50 + 50nN div L``, and a term that it has tf times counts ``10**9 tf div (1000 tf + 20m)`` times its weight.

    Equal scores are ranked by ascending ``doc_id``, null first. Documents that score 0 are left out, so null and
    empty texts are never found and items without known terms have no rows. Every row of ``docs`` is a document, also a
    repeated one. Rows of ``queries`` with one ``item_id`` form one item with the terms of all.
    """
    texts, queries = texts_of(docs), queries.select("item_id", "text")
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // QUERY_CHARACTERS
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    found = [_best_for(texts, queries.where(part == i).toArrow(), k) for i in range(parts)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _best_for(texts: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    spark, (items, vocabulary, terms) = texts.sparkSession, _queries(queries)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    item_type = "string" if pa.types.is_string(items.type) else "int" if pa.types.is_int32(items.type) else "long"
    result = f"item_id {item_type}, doc_id {id_type}, score long"
    if not len(vocabulary):
        return spark.createDataFrame([], result).select("item_id", F.lit(1).alias("rank"), "doc_id", "score")
    counted = written(texts.mapInArrow(
        lambda it: _count_terms(it, vocabulary), f"doc_id {id_type}, length long, terms array<int>, times array<int>"
    ))
    n, total = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary))
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
    normaliser = F.expr(f"50 + (50 * length * {n}L) div {max(total, 1)}L")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    strata = counted.where(F.size("terms") > 0).select("doc_id", normaliser.alias("normaliser"), "terms", "times")
    found = strata.repartitionByRange(tasks, "normaliser", "doc_id").sortWithinPartitions("normaliser").mapInArrow(
        lambda it: _search(it, items, terms, weights, k), result
    )
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_search_query(spark: SparkSession, root: str) -> DataFrame:
    """The fifty best documents for every benchmark item."""
    return ranked_search(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))
