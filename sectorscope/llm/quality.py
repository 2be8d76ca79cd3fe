"""Text quality from trusted examples and unlabelled text alone.

Good texts are labelled, and the rest of the web is a mixture of good and bad ones. Positive-unlabelled
learning estimates the risk of calling bad texts good as the unlabelled texts' risk less the share that
good ones add to it, and never lets that estimate fall below zero. With squared loss, both parts depend on
the features only through sums of their products. So one pass over all documents gathers these
sums, and the risk is then minimised exactly as if every document were at hand.

No bad example is needed. The share of good texts among all (the class prior) is the lowest ratio, over all
scores, of the share of all texts above a score to the share of trusted texts above it. Each text's score in
that estimate comes from a model that hasn't seen the text, since a model favours the texts it learnt from.

The features describe a text's shape: the shares of kinds of characters, repeated words, word lengths.
Each is cut into steps at quantiles of the whole corpus, so the model can follow any curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, FloatType

from sectorscope.llm.hashing import mix, split_words
from sectorscope.llm.tables import read_text_table, texts_of, written

#: Kinds of bytes whose shares are features: letters by case, digits, white space, marks, and all else.
_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:'\"()-?", "!", "|", "*#%&$@^~=+_<>{}[]\\/`"]
_GROUP_OF = np.full(256, len(_GROUPS), np.int64)
for _i, _chars in enumerate(_GROUPS):
    _GROUP_OF[[ord(c) for c in _chars]] = _i
SHAPES = len(_GROUPS) + 6
#: Steps of each feature.
STEPS = 8
#: The score from which a text counts as good.
GOOD = 0.7
#: Parts of the corpus, each scored by a model of the others to estimate the class prior.
FOLDS = 4
#: Weight penalty, over the root of the number of trusted texts.
PENALTY = 0.3


def text_shapes(column: pa.Array) -> Iterator[np.ndarray]:
    """A row of features for each text; texts without words are all zeros."""
    for words in split_words(column, lower=False):
        texts, count = len(words.first) - 1, np.diff(words.first)
        sizes = np.diff(words.offsets)
        byte_text = np.repeat(np.arange(texts) * (len(_GROUPS) + 1), sizes)
        groups = np.bincount(byte_text + _GROUP_OF[words.data], minlength=texts * (len(_GROUPS) + 1))
        text = np.repeat(np.arange(texts), count)
        distinct = np.unique(mix(words.hashes + text.astype(np.uint64)), return_index=True)[1]
        again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1]))
        length = (words.ends - words.starts).astype(np.float64)
        some = np.maximum(count, 1)
        mean = np.bincount(text, length, texts) / some
        out = np.column_stack([
            groups.reshape(texts, -1) / np.maximum(sizes, 1)[:, None],
            np.log1p(count),
            np.bincount(text[distinct], minlength=texts) / some ** 0.8,
            np.bincount(text[again], minlength=texts) / some,
            mean,
            np.sqrt(np.maximum(np.bincount(text, length**2, texts) / some - mean**2, 0)),
        ])
        out[count == 0] = 0
        yield out


@arrow_udf(ArrayType(FloatType()))
def _shapes(text: pa.Array) -> pa.Array:
    rows = np.concatenate([*text_shapes(text), np.zeros((0, SHAPES))]).astype(np.float32)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * SHAPES, rows.reshape(-1))


def _steps(shapes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """0/1 features: whether each shape lies above each of its cuts, and a constant."""
    above = shapes[:, :, None] > cuts[None]
    return np.column_stack([above.reshape(len(shapes), -1), np.ones(len(shapes))]).astype(np.float64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), SHAPES)


def _products(batches: Iterator[pa.RecordBatch], cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each fold, sums of products of the features, over all texts and over the trusted ones."""
    width = SHAPES * (STEPS - 1) + 1
    sums = np.zeros((FOLDS, 2, width, width))
    for batch in batches:
        x = _steps(_matrix(batch.column("shapes")), cuts)
        fold = batch.column("fold").to_numpy()
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
        for k in range(FOLDS):
            for i, rows in enumerate((fold == k, (fold == k) & trusted)):
                sums[k, i] += x[rows].T @ x[rows]
    yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})


def _add(rows: pa.Table) -> pa.Table:
    return pa.table({"sums": [sum(np.frombuffer(r.as_py()) for r in rows["sums"]).tobytes()]})


def fit_non_negative(every: np.ndarray, good: np.ndarray, prior: float, penalty: float = 1e-4, rounds: int = 3000) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk with squared loss.

    ``every`` and ``good`` are mean products of features over unlabelled and over trusted texts; their last
    feature is constant. ``prior`` is the share of good texts among the unlabelled.
    """
    weights = ahead = np.zeros(len(every))
    rate = 0.5 / (np.linalg.eigvalsh(every)[-1] + 2 * prior * np.linalg.eigvalsh(good)[-1] + penalty)
    for step in range(1, rounds + 1):
        # Loss (1 - f)^2 on good texts and (1 + f)^2 on bad ones.
        gradient = 2 * prior * (good @ ahead - good[-1]) + 2 * penalty * ahead
        unlabelled, share = every @ ahead + every[-1], good @ ahead + good[-1]
        bad = (ahead @ every @ ahead + 2 * every[-1] @ ahead + 1) - prior * (ahead @ good @ ahead + 2 * good[-1] @ ahead + 1)
        if bad > 0:
            gradient += 2 * (unlabelled - prior * share)
        following = ahead - rate * gradient
        ahead = following + (step - 1) / (step + 2) * (following - weights)
        weights = following
    return weights


def _fit(sums: np.ndarray, prior: float) -> np.ndarray:
    """Weights from the sums of some folds."""
    every, good = sums.sum(axis=0)
    trusted = max(good[-1, -1], 1)
    return fit_non_negative(every / max(every[-1, -1], 1), good / trusted, prior, PENALTY / np.sqrt(trusted))


def class_prior(table: list[tuple[float, int, int]]) -> float:
    """The share of good texts, from ``(margin, texts, trusted texts)`` of each margin; a half if none is trusted.

    Where only good texts lie, the share of all texts is the prior times the share of trusted ones. Elsewhere
    it is more. So the lowest ratio counts, with an allowance for chance where few texts are left.
    """
    counts = np.array([c for _, *c in sorted(table, reverse=True)], float).reshape(-1, 2)
    totals = counts.sum(axis=0)
    if not totals.all():
        return 0.5
    every, good = (counts.cumsum(axis=0) / totals)[counts[:, 1].cumsum() > 0].T
    chance = np.sqrt(every * (1 - every) / totals[0]) + np.sqrt(good * (1 - good) / totals[1]) + 1 / totals[1]
    lowest = np.argmin((every + chance) / good)
    return float(np.clip(every[lowest] / good[lowest], 0.01, 0.99))


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Score every text: ``doc_id, score``; 0 to 1, and good from ``GOOD`` on.

    ``trusted`` holds labels, ``doc_id`` and ``quality``. Only those of good texts (1) are used, and all others
    change nothing. Without any good label, no text counts as good. Null and empty texts have a score like any
    other. Rows that share an id are scored one by one.
    """
    shapes = written(texts_of(docs).select("doc_id", _shapes("text").alias("shapes")))
    good = trusted.where("doc_id is not null and quality = 1").select("doc_id", F.lit(True).alias("trusted")).distinct()
    # Equal texts share a fold, so that no model is tested on a copy of what it learnt from.
    fold = F.pmod(F.xxhash64("shapes"), F.lit(FOLDS)).cast("int")
    marked = written(shapes.join(good, "doc_id", "left").select(
        "doc_id", "shapes", F.coalesce("trusted", F.lit(False)).alias("trusted"), fold.alias("fold")))
    shares = [(i + 1) / STEPS for i in range(STEPS - 1)]
    of = marked.agg(*[F.percentile_approx(F.col("shapes")[i], shares, 1000).alias(f"q{i}") for i in range(SHAPES)]).first()
    cuts = np.array([q if q is not None else [0.0] * (STEPS - 1) for q in of])

    partial = marked.select("shapes", "trusted", "fold").mapInArrow(lambda it: _products(it, cuts), "sums binary")
    groups = partial.withColumn("g", F.pmod(F.spark_partition_id(), F.lit(64))).groupBy("g").applyInArrow(_add, "sums binary")
    width = SHAPES * (STEPS - 1) + 1
    sums = np.zeros((FOLDS, 2, width, width))
    for row in groups.toLocalIterator():
        sums += np.frombuffer(row["sums"]).reshape(sums.shape)

    def margins(weights: np.ndarray) -> Column:
        """The margin of each text under the weights of its fold."""
        @arrow_udf("double")
        def margin(shape: pa.Array, fold: pa.Array) -> pa.Array:
            return pa.array((_steps(_matrix(shape), cuts) * weights[fold.to_numpy()]).sum(axis=1))

        return margin("shapes", "fold")

    prior = 0.5
    for _ in range(2):
        unseen = margins(np.stack([_fit(np.delete(sums, k, axis=0), prior) for k in range(FOLDS)]))
        # Margins in hundredths: at most a thousand rows at any size.
        steps = F.round(F.greatest(F.lit(-5.0), F.least(F.lit(5.0), unseen)) * 100).cast("int")
        table = marked.groupBy(steps.alias("step")).agg(F.count("*").alias("texts"), F.count_if("trusted").alias("good")).collect()
        prior = class_prior([(r["step"] / 100, r["texts"], r["good"]) for r in table])
    # The model's own border between good and bad is a margin of 0.
    border = float(np.log(GOOD / (1 - GOOD)))
    final = margins(np.tile(_fit(sums, prior), (FOLDS, 1)))
    return marked.select("doc_id", (1 / (1 + F.exp(-(4 * final + border)))).alias("score"))


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, with a quarter of the labels held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = read_text_table(spark, root, "labels").where(~held_out)
    scored = score_quality(read_text_table(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
