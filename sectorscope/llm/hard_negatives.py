"""Mining hard negatives: rows of another label that score just below an anchor's positives.

Each positive of an anchor opens a window of allowed scores, from a share of the positive's own score up to it. The
windows overlap, but their upper limits cut the scores into disjoint slots, and a row falls into one slot only. The
best rows of each slot are kept, first in each task and then over all tasks. A positive's window starts at the top
of its slot, so walking from the lowest slot up and merging each slot with the best of those below it
answers every window. Scores below a window's lower limit are at the end of its list and are cut.

Vectors are compared in blocks: every block of rows meets every block of anchors in an equi-join on the anchors'
block, so neither side has to fit into one place, and each pair of blocks is one matrix product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sectorscope.llm.tables import written

#: Rows in a block, at most, and anchors, about.
ROWS, ANCHORS = 1024, 256
#: Anchor blocks whose best rows a task keeps before it hands them on.
_KEPT = 64
#: Below every score: the limit where an anchor has fewer positives than asked for.
_NONE = np.iinfo(np.int64).min


def _pack(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``size`` vectors of one length, as whole numbers."""
    for batch in batches:
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            for at in range(0, len(rows), size):
                part = batch.take(pa.array(rows[at : at + size]))
                values = part.column("vector").flatten().to_numpy().astype(np.float64)
                yield pa.RecordBatch.from_pydict({
                    "width": pa.array([width], pa.int32()),
                    "ids": [part.column("id").to_numpy()],
                    "labels": [part.column("label").to_numpy()],
                    "vectors": [np.floor(scale * values).astype(np.int64).tobytes()],
                })


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    given = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    return vectors.where(given & finite).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").alias("vector"), F.size("embedding").alias("width"),
    )


def _packed(rows: DataFrame, size: int, scale: int) -> DataFrame:
    return rows.mapInArrow(
        lambda it: _pack(it, size, scale), "width int, ids array<long>, labels array<long>, vectors binary"
    )


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products; in doubles where those are exact."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2**53:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


def _first(k: int, group: np.ndarray, score: np.ndarray, id_: np.ndarray) -> np.ndarray:
    """Places of the first ``k`` of each group, higher scores first and ties by smaller id."""
    order = np.lexsort((id_, -score, group))
    group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < k]


SlotOf = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _best_rows(batches: Iterator[pa.RecordBatch], k: int, slots: int, slot_of: SlotOf) -> Iterator[pa.RecordBatch]:
    """The first ``k`` rows of each anchor and slot among the pairs of blocks that one task gets.

    ``slot_of`` takes the scores of a pair of blocks, where they have one label, where they have one id and the
    anchors' limits, and gives the slot of each score, -1 for those that don't count.
    """
    kept: dict[int, tuple[np.ndarray, ...]] = {}

    def hand_on() -> pa.RecordBatch:
        group, score, id_ = (np.concatenate(part) for part in zip(*kept.values(), strict=True))
        block = np.repeat(np.fromiter(kept, np.int64), [len(group) for group, *_ in kept.values()])
        kept.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(block), *(pa.array(x.astype(np.int32)) for x in divmod(group, slots)), pa.array(score), pa.array(id_)],
            ["block", "place", "slot", "score", "id"],
        )

    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        for i in range(len(batch)):
            def values(name: str, i: int = i) -> np.ndarray:
                return columns[name][i].values.to_numpy()

            anchors, rows = (
                np.frombuffer(columns[vectors][i].as_py(), np.int64).reshape(len(values(ids)), -1)
                if columns["width"][i].as_py() else np.zeros((len(values(ids)), 0), np.int64)
                for vectors, ids in (("anchor_vectors", "anchor_ids"), ("vectors", "ids"))
            )
            scores = _products(anchors, rows)
            slot = slot_of(
                scores, values("anchor_labels")[:, None] == values("labels"), values("anchor_ids")[:, None] == values("ids"),
                values("limits").reshape(len(scores), -1),
            )
            anchor, row = np.nonzero(slot >= 0)
            found = anchor * slots + slot[anchor, row], scores[anchor, row], values("ids")[row]
            block = columns["block"][i].as_py()
            if block in kept:
                found = tuple(np.concatenate(both) for both in zip(kept[block], found, strict=True))
            best = _first(k, *found)
            kept[block] = tuple(part[best] for part in found)
            if len(kept) > _KEPT:
                yield hand_on()
    if kept:
        yield hand_on()


def _positive(scores: np.ndarray, same_label: np.ndarray, same_id: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return np.where(same_label & ~same_id, 0, -1)


def _negative(share: int) -> SlotOf:
    def slot(scores: np.ndarray, same_label: np.ndarray, same_id: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The last positive that scores no less; rows below that one's lower limit are in no window."""
        found = np.full(scores.shape, -1)
        for at, limit in enumerate(limits.T[:, :, None]):
            below = ~same_label & (scores <= limit) & (limit > _NONE)
            found[below] = np.where(100 * scores >= share * limit, at, -1)[below]
        return found

    return slot


def _search(rows: DataFrame, anchors: DataFrame, k: int, slots: int, slot_of: SlotOf) -> DataFrame:
    """The first ``k`` rows of every anchor and slot: ``block, place, slot, found``, in order."""
    # Only the numbers of the anchors' blocks are gathered, one for some hundred anchors.
    blocks = anchors.groupBy("width").agg(F.collect_list("block").alias("blocks"))
    pairs = rows.join(blocks, "width").withColumn("block", F.explode("blocks")).drop("blocks", "width")
    best = pairs.join(anchors, "block").mapInArrow(
        lambda it: _best_rows(it, k, slots, slot_of), "block long, place int, slot int, score long, id long"
    )
    at = F.row_number().over(Window.partitionBy("block", "place", "slot").orderBy(F.desc("score"), "id"))
    first = best.withColumn("at", at).where(F.col("at") <= k)
    listed = F.array_sort(F.collect_list(F.struct("at", "id", "score")))
    return first.groupBy("block", "place", "slot").agg(listed.alias("found"))


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, share: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives for each row of ``anchors``; both tables have ``vec_id, embedding, label``.

    Components become ``floor(scale * x)``, and a row's score is its integer inner product with the anchor. Higher
    scores come first, ties by smaller ``vec_id``. An anchor's positives are its first ``positives`` rows of the
    same label with another ``vec_id``. For each of them, the first ``negatives`` rows of another label are
    returned whose score is at most the positive's and at least ``share`` hundredths of it:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id, label or vector and those with a null or non-finite component take no part, and vectors of
    different lengths are not compared. Repeated rows count each, anchors too. A hundred times a score must fit into 64 bits.
    """
    rows = written(_packed(_usable(vectors), ROWS, scale))
    chosen = _usable(anchors)
    few = _packed(chosen.repartition(1 + chosen.count() // ANCHORS), 2 * ANCHORS, scale)
    packed = written(few.select(
        F.monotonically_increasing_id().alias("block"), "width", *(F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "vectors"))
    ))

    none = packed.withColumn("limits", F.expr("transform(anchor_ids, x -> 0L)"))
    near = written(_search(rows, none, positives, 1, _positive).select("block", "place", F.col("found").alias("near")))
    limits = near.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("place", "near.score"))).alias("by_place"))
    no_limit = F.array_repeat(F.lit(int(_NONE)), positives)
    padded = F.transform(
        F.sequence(F.lit(0), F.size("anchor_ids") - 1),
        lambda place: F.slice(F.concat(F.coalesce(F.try_element_at("by_place", place), F.array().cast("array<long>")), no_limit), 1, positives),
    )
    limited = packed.join(limits, "block").withColumn("limits", F.flatten(padded)).drop("by_place")
    slots = written(_search(rows, written(limited), negatives, positives, _negative(share)))

    merged = near.join(
        slots.groupBy("block", "place").agg(F.map_from_entries(F.collect_list(F.struct("slot", "found"))).alias("slots")), ["block", "place"]
    )
    empty = F.array().cast(slots.schema["found"].dataType)
    below = empty
    for slot in reversed(range(positives)):
        own = F.coalesce(F.try_element_at("slots", F.lit(slot)), empty)
        merged = merged.withColumn(f"window_{slot}", F.slice(F.concat(own, below), 1, negatives))
        below = F.col(f"window_{slot}")
    ids = packed.select("block", F.posexplode("anchor_ids").alias("place", "anchor_id"))
    windows = merged.select(
        "block", "place", F.posexplode("near").alias("slot", "positive"), F.array(*(f"window_{i}" for i in range(positives))).alias("windows")
    )
    found = windows.select("block", "place", "positive", F.posexplode(F.col("windows")[F.col("slot")]).alias("at", "negative"))
    return found.where(F.col("negative.score") * 100 >= F.col("positive.score") * share).join(ids, ["block", "place"]).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"),
    )
