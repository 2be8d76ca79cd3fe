"""Classifier replies: parsing, positional alignment, coercion to labels and article labelling.

A reply is meant to be a JSON array with one object per title, in order. Replies fail open:
anything unusable labels the title as a relevant ``Tese``, and ``label_fallback`` records that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.text import unicode_trim
from sectorscope.operators.counts import EVENT_TYPES
from sectorscope.operators.ranking import sequence_within

JSON_FENCE_OPEN = "^```json"
FENCE_CLOSE = "```$"


def reply_array(reply: Column) -> Column:
    """The reply as ``array<variant>``: trimmed, a ```` ```json ```` opening and a ```` ``` ```` closing
    fence removed, trimmed again; null unless what remains is a JSON array."""
    body = unicode_trim(F.regexp_replace(F.regexp_replace(unicode_trim(reply), JSON_FENCE_OPEN, ""), FENCE_CLOSE, ""))
    parsed = F.try_parse_json(body)
    return F.when(F.schema_of_variant(parsed).startswith("ARRAY"), F.try_variant_get(parsed, "$", "array<variant>"))


def label_parse(replies: DataFrame) -> DataFrame:
    arr = reply_array(F.col("reply"))
    return replies.select(
        "batch_id",
        arr.isNotNull().alias("ok"),
        F.size(arr).cast("int").alias("_n"),
        F.size("titles").cast("int").alias("n_titles"),
    ).select("batch_id", "ok", F.when(F.col("ok"), F.col("_n")).alias("n_elements"), "n_titles")


def aligned_elements(replies: DataFrame) -> DataFrame:
    """One row per batch and title position with the reply element at that position (variant).

    The reply is parsed once per batch, in a projection below the explode; selecting it next to
    the generator would make Spark parse it again for every title.
    """
    parsed = replies.select("batch_id", "sector_id", "replied_at", "titles", reply_array(F.col("reply")).alias("_arr"))
    return parsed.select(
        "batch_id", "sector_id", "replied_at", "_arr", F.posexplode("titles").alias("pos", "title"),
    ).select(
        "batch_id", "sector_id", "replied_at", F.col("pos").cast("int").alias("pos"), "title",
        F.get(F.col("_arr"), F.col("pos")).alias("element"),
    )


def label_align(replies: DataFrame) -> DataFrame:
    return aligned_elements(replies).select(
        "batch_id", "pos", "title", F.to_json("element").alias("element"), F.col("element").isNull().alias("padded")
    )


def _truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: null, false, 0, '', [] and {} are false."""
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(kind == "STRING", F.try_variant_get(v, "$", "string") != "")
        .when(kind.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(kind.startswith("OBJECT"), kind != "OBJECT<>")
        .when(kind == "VOID", F.lit(False))
        .otherwise(F.try_variant_get(v, "$", "double") != 0)
    )


def _string_or(v: Column, path: str, default: str) -> Column:
    field = F.try_variant_get(v, path, "variant")
    return F.coalesce(
        F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string")), F.lit(default)
    )


def coerce_labels(aligned: DataFrame) -> DataFrame:
    """Apply the label defaults to aligned elements (see module docstring)."""
    e = F.col("element")
    is_obj = F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))
    rel_field = F.try_variant_get(e, "$.relevante", "variant")
    relevante = F.when(rel_field.isNull(), F.lit(True)).otherwise(_truthy(rel_field))
    tipo_raw = _string_or(e, "$.tipo", "")
    tipo = F.when(tipo_raw.isin(EVENT_TYPES), tipo_raw).otherwise(F.lit("Tese"))
    emp_arr = F.try_variant_get(e, "$.empresas", "array<variant>")
    empresas = F.coalesce(
        F.transform(
            F.filter(emp_arr, lambda x: F.schema_of_variant(x) == "STRING"),
            lambda x: F.try_variant_get(x, "$", "string"),
        ),
        F.array().cast("array<string>"),
    )
    valor = _string_or(e, "$.valor", "")
    return aligned.select(
        *[c for c in aligned.columns if c != "element"],
        F.when(is_obj, relevante).otherwise(F.lit(True)).alias("relevante"),
        F.when(is_obj, tipo).otherwise(F.lit("Tese")).alias("tipo"),
        F.when(is_obj, empresas).otherwise(F.array().cast("array<string>")).alias("empresas"),
        F.when(is_obj, valor).otherwise(F.lit("")).alias("valor"),
        (~is_obj).alias("label_fallback"),
    )


def label_rows(replies: DataFrame) -> DataFrame:
    """One coerced label per batch and title position, with the batch's sector and reply time."""
    return coerce_labels(aligned_elements(replies))


def best_labels(labels: DataFrame) -> DataFrame:
    """The label that wins for each sector and exact title: latest reply, then highest batch,
    then lowest position. A partial aggregation; no window over a whole sector."""
    order = F.struct(F.col("replied_at"), F.col("batch_id"), (-F.col("pos")).alias("neg_pos"))
    payload = F.struct("relevante", "tipo", "empresas", "valor", "label_fallback")
    return (
        labels.groupBy("sector_id", "title")
        .agg(F.max_by(payload, order).alias("_l"))
        .select("sector_id", "title", "_l.*")
    )


def label_articles(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the winning label to each article by sector and trimmed title; unlabelled articles
    are relevant ``Tese`` with no companies and no value."""
    best = best_labels(labels).drop("label_fallback")
    return articles.join(best, ["sector_id", "title"], "left").select(
        *articles.columns,
        F.coalesce("relevante", F.lit(True)).alias("relevante"),
        F.coalesce("tipo", F.lit("Tese")).alias("tipo"),
        F.coalesce("empresas", F.array().cast("array<string>")).alias("empresas"),
        F.coalesce("valor", F.lit("")).alias("valor"),
    )


def relevant_articles(articles: DataFrame, labels: DataFrame) -> DataFrame:
    return label_articles(articles, labels).where(F.col("relevante"))


def label_fallback_rate(replies: DataFrame) -> DataFrame:
    parsed = label_parse(replies).join(replies.select("batch_id", "sector_id"), "batch_id")
    per_batch = parsed.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("batches"), F.sum(F.when(~F.col("ok"), 1).otherwise(0)).cast("long").alias("failed")
    )
    per_title = label_rows(replies).groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("titles"), F.sum(F.when(F.col("label_fallback"), 1).otherwise(0)).cast("long").alias("fallback")
    )
    return (
        per_batch.join(per_title, "sector_id", "left")
        .select(
            "sector_id", "batches", "failed",
            F.coalesce("titles", F.lit(0)).cast("long").alias("titles"),
            F.coalesce("fallback", F.lit(0)).cast("long").alias("fallback"),
        )
        .withColumn("share", F.when(F.col("titles") > 0, F.col("fallback") / F.col("titles")).otherwise(F.lit(0.0)))
    )


def classify_batches(articles: DataFrame, size: int = 20) -> DataFrame:
    """Each sector's titles in arrival order cut into batches of ``size``, with the numbered prompt."""
    numbered = sequence_within(articles.select("sector_id", "article_id", "title"), "sector_id", "article_id")
    grouped = numbered.groupBy("sector_id", F.call_function("div", F.col("seq") - 1, F.lit(size)).alias("batch_no")).agg(
        F.array_sort(F.collect_list(F.struct("seq", "title"))).alias("_items")
    )
    titles = F.transform("_items", lambda s: s["title"])
    prompt = F.array_join(
        F.transform(titles, lambda t, i: F.concat((i + 1).cast("string"), F.lit(". "), t)), "\n"
    )
    return grouped.select(
        "sector_id", F.col("batch_no").cast("long").alias("batch_no"), F.size(titles).cast("int").alias("n"),
        titles.alias("titles"), prompt.alias("prompt"),
    )
