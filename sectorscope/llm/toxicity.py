"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after the other, and each model also sees the probabilities of the
categories before it. While training, these come from models that haven't seen the text (out of fold),
so later models learn how far to trust them. Features are the distinct words and word beginnings of a
text that are typical of a category. Beginnings catch inflected forms; one term in a very long text
counts as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sectorscope.llm.hashing import ALNUM, mix, split_words
from sectorscope.llm.linear import fit_logistic, sigmoid
from sectorscope.llm.tables import read_text_table, texts_of

#: Labelled texts that the models are fitted on: at most so many with any category, and so many without.
MARKED, UNMARKED = 2000, 6000
FOLDS = 4
BEGINNINGS = (4, 5, 6)
#: A term is typical of a category if so many of its texts have it, and its share is so many times that elsewhere.
MIN_TEXTS, MIN_RATIO = 4, 8.0
#: Different typical terms that make a text severe, where labels don't tell.
SEVERE_TERMS = 6


def _terms(column: pa.Array, only: np.ndarray | None = None) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Distinct terms of some texts at a time: the rows, then text and term of each; ``only`` is sorted."""
    if only is not None:
        seen = np.zeros(1 << 18, bool)
        seen[only >> np.uint64(46)] = True
    for words in split_words(column, lower=True, kinds=ALNUM):
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        rows, terms = [], []
        for hashes in (words.hashes, *(words.prefixes(n) for n in BEGINNINGS)):
            if only is None:
                rows, terms = [*rows, text], [*terms, hashes]
                continue
            maybe = np.flatnonzero(seen[hashes >> np.uint64(46)])
            at = np.minimum(np.searchsorted(only, hashes[maybe]), len(only) - 1)
            found = only[at] == hashes[maybe] if len(only) else np.zeros(0, bool)
            rows, terms = [*rows, text[maybe[found]]], [*terms, hashes[maybe[found]]]
        row, term = np.concatenate(rows), np.concatenate(terms)
        _, distinct = np.unique(mix(term + row.astype(np.uint64)), return_index=True)
        yield words.rows, row[distinct], term[distinct]


@dataclass
class Sample:
    """Texts to learn from: the terms (sorted) that may be typical of a category, and the texts that have them.

    ``parts`` lists text and term (as its place in ``terms``) for some texts at a time. Counts go through one part after
    the other, so that a fit needs little memory besides.
    """

    parts: list[tuple[np.ndarray, np.ndarray]]
    terms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, marked: np.ndarray) -> Sample:
        """``marked`` are the texts of any category; a term that few of them have is typical of none."""
        found = [np.zeros(0, np.uint64), *(term for _, _, term in _terms(texts.filter(pa.array(marked))))]
        terms, count = np.unique(np.concatenate(found), return_counts=True)
        terms = terms[count >= MIN_TEXTS]
        return cls([((row + rows.start).astype(np.int32), np.searchsorted(terms, term).astype(np.int32))
                    for rows, row, term in _terms(texts, terms)], terms)

    def count(self, texts: np.ndarray) -> np.ndarray:
        """How many of ``texts`` (0 or 1 for each) have each term."""
        total = np.zeros(len(self.terms))
        for row, code in self.parts:
            total += np.bincount(code, texts[row], len(total))
        return total

    def having(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and place of each ``wanted`` term (true or false for each)."""
        none = np.zeros(0, np.int32)
        own = [(none, none), *((row[use], code[use]) for row, code in self.parts for use in [wanted[code]])]
        return np.concatenate([row for row, _ in own]), np.concatenate([code for _, code in own])

    def of_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, code = self.having(np.isin(self.terms, terms))
        return row, self.terms[code]


@dataclass
class Link:
    """One model of the chain: its typical terms (sorted) and weights for them, earlier categories and a constant."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, sample: Sample, labels: np.ndarray, earlier: np.ndarray, train: np.ndarray) -> Link:
        positives = labels[train].sum()
        marked = sample.count(labels * train)
        others = sample.count(train.astype(np.float64)) - marked
        ratio = (marked + 0.5) / (positives + 1) / ((others + 0.5) / (train.sum() - positives + 1))
        typical = (marked >= MIN_TEXTS) & (ratio >= MIN_RATIO)
        row, code = sample.having(typical)
        use, column, place = train[row], np.cumsum(typical) - 1, np.cumsum(train) - 1
        shape = int(train.sum()), int(typical.sum())
        weights = fit_logistic(place[row[use]], column[code[use]], shape, labels[train], earlier[train])
        return cls(sample.terms[typical], weights)

    def score(self, row: np.ndarray, term: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
            known = self.terms[at] == term
            total = np.bincount(row[known], self.weights[at[known]], len(earlier))
        else:
            total = np.zeros(len(earlier))
        return sigmoid(total + earlier @ self.weights[len(self.terms) : -1] + self.weights[-1])


def fit_chain(sample: Sample, labels: np.ndarray) -> list[Link]:
    """One model for each column of ``labels`` (0 or 1, a row for each text), in order."""
    fold = np.arange(len(labels)) % FOLDS
    chain, earlier = [], np.zeros((len(labels), 0))
    for target in labels.T.astype(np.float64):
        chain.append(Link.fit(sample, target, earlier, fold >= 0))
        unseen = np.zeros(len(labels))
        for k in range(FOLDS):
            link = Link.fit(sample, target, earlier, fold != k)
            unseen[fold == k] = link.score(*sample.of_terms(link.terms), earlier)[fold == k]
        earlier = np.column_stack([earlier, unseen])
    return chain


def severe_texts(sample: Sample, toxic: np.ndarray) -> np.ndarray:
    """Toxic texts with several different terms that are typical of toxic ones."""
    every = np.ones(len(toxic), bool)
    typical = Link.fit(sample, toxic.astype(np.float64), np.zeros((len(toxic), 0)), every).terms
    row, _ = sample.of_terms(typical)
    return (toxic > 0) & (np.bincount(row, minlength=len(toxic)) >= SEVERE_TERMS)


def train_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("toxic",)) -> dict[str, Link]:
    """Fit the chain on labelled documents: at most ``MARKED`` with a category and ``UNMARKED`` without.

    ``labels`` has ``doc_id`` and a 0/1 column for each category; null counts as 0. With one category
    only, the chain starts with ``severe``, found from how many typical terms a text has. The texts
    are drawn by a hash of their ids, so the same tables give the same models.
    """
    marks = [F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in categories]
    known = labels.where("doc_id is not null").select("doc_id", *marks)
    by_hash = F.xxhash64("doc_id"), F.col("doc_id")
    marked = F.greatest(*categories, F.lit(0)) > 0
    drawn = known.where(marked).orderBy(*by_hash).limit(MARKED).union(known.where(~marked).orderBy(*by_hash).limit(UNMARKED))
    drawn = docs.sparkSession.createDataFrame(drawn.toArrow().to_pandas(), drawn.schema)
    sample = texts_of(docs).join(F.broadcast(drawn), "doc_id").orderBy(*by_hash).toArrow()
    target = np.column_stack([sample[c].to_numpy() for c in categories])
    texts = Sample.of(sample["text"].combine_chunks(), (target > 0).any(axis=1))
    names = list(categories)
    if len(names) == 1:
        names, target = ["severe", *names], np.column_stack([severe_texts(texts, target[:, 0]), target])
    return dict(zip(names, fit_chain(texts, target), strict=True))


def toxicity_of(chain: dict[str, Link]):
    """A function of a text column: a struct with the probability of each category."""
    terms = np.unique(np.concatenate([link.terms for link in chain.values()]))

    @arrow_udf(f"struct<{', '.join(f'{name}: double' for name in chain)}>")
    def score(text: pa.Array) -> pa.Array:
        out = np.zeros((len(text), len(chain)))
        for rows, row, term in _terms(text, terms):
            for i, link in enumerate(chain.values()):
                out[rows, i] = link.score(row, term, out[rows, :i])
        return pa.StructArray.from_arrays([pa.array(c) for c in out.T], list(chain))

    return score


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each document's category probabilities and whether it is toxic.

    Returns ``doc_id, severe, toxic_score, toxic``. Null and empty texts have no terms and aren't toxic.
    """
    chain = train_toxicity(docs, labels)
    scored = texts_of(docs).select("doc_id", toxicity_of(chain)("text").alias("of"))
    return scored.select(
        "doc_id", "of.severe", F.col("of.toxic").alias("toxic_score"), (F.col("of.toxic") >= threshold).alias("toxic")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text is toxic; all columns stay."""
    score = toxicity_of(train_toxicity(docs, labels))
    return docs.where(score("text")["toxic"] < threshold)


def toxicity_query(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxic_documents(read_text_table(spark, root, "documents"), read_text_table(spark, root, "labels"))
