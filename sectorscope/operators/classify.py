"""Calling a caller-supplied headline classifier once per batch of titles.

The classifier is any Python function ``titles -> reply text`` (for example a client of a hosted
language model). It runs inside ``mapInPandas`` on the executors, one call per batch of at most
twenty titles; everything after the call (parsing, alignment, defaults) is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.labels import coerce_labels, reply_array
from sectorscope.operators.rules import rule_reply
from sectorscope.session import ship_library
from sectorscope.sources.store import shared

Classifier = Callable[[list[str]], str]


def _call_batches(classifier: Classifier):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            replies = []
            for titles in pdf["titles"]:
                try:
                    replies.append(classifier(list(titles)))
                except Exception:
                    replies.append(None)
            yield pdf.assign(reply=replies)

    return run


def classify_pluggable(batches: DataFrame, classifier: Classifier = rule_reply, tasks: int | None = None) -> DataFrame:
    """Label every title of every batch; a failed call or unusable reply labels each title of the
    batch as a relevant ``Tese`` with ``label_fallback`` set.

    Calls are spread over ``tasks`` tasks, four for each core by default. Replies are kept in the checkpoint
    folder, so reading the labels again doesn't call the classifier again.
    """
    tasks = tasks or 4 * batches.sparkSession.sparkContext.defaultParallelism
    ship_library(batches.sparkSession)
    schema = "sector_id string, batch_no bigint, titles array<string>, reply string"
    spread = batches.select("sector_id", "batch_no", "titles").repartition(tasks)
    replied = shared(spread.mapInPandas(_call_batches(classifier), schema))
    parsed = replied.select("sector_id", "batch_no", "titles", reply_array(F.col("reply")).alias("_arr"))
    aligned = parsed.select(
        "sector_id", "batch_no", "_arr", F.posexplode("titles").alias("pos", "title")
    ).select("sector_id", "batch_no", F.col("pos").cast("int").alias("pos"), "title", F.get(F.col("_arr"), F.col("pos")).alias("element"))
    return coerce_labels(aligned)
