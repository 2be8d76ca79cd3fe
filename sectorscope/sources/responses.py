"""Landed article-API responses: one row per article, and the reasons responses are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.text import unicode_trim

ARTICLE_FIELDS = ["title", "seendate", "domain", "url", "sourcecountry", "language"]


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def string_field(v: Column, path: str) -> Column:
    """A JSON field's text; null when missing, JSON null or not a string (numbers are not cast)."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def with_payload(responses: DataFrame) -> DataFrame:
    """Adds ``articles`` (array<variant> or null) and ``reject_reason`` to each response.

    Each body is trimmed and parsed once, in its own projection, and everything else reads the
    parsed value.
    """
    parsed = responses.withColumn("_body", unicode_trim(F.col("body"))).withColumn(
        "_doc", F.when(F.col("_body").startswith("{"), F.try_parse_json(F.col("_body")))
    )
    arr = F.try_variant_get(F.col("_doc"), "$.articles", "array<variant>")
    return (
        parsed.withColumn("_arr", arr)
        .withColumn("articles", F.when(F.col("status") == 200, F.col("_arr")))
        .withColumn(
            "reject_reason",
            F.when(F.col("status") != 200, F.lit("status"))
            .when(F.col("_doc").isNull(), F.lit("not json"))
            .when(F.col("_arr").isNull(), F.lit("no articles")),
        )
        .drop("_body", "_doc", "_arr")
    )


def article_payload_scan(responses: DataFrame) -> DataFrame:
    """One row per JSON-object element of each accepted response, with its 0-based position.

    Rejected responses (non-200, HTML, truncated JSON, ``{}``) give no rows. Element fields are
    kept exactly as written; a missing, null or non-string field is null.
    """
    exploded = (
        with_payload(responses)
        .where(F.col("articles").isNotNull())
        .select(
            "response_id", "sector_id", "slice_start", "slice_end", "fetched_at",
            F.posexplode("articles").alias("pos", "element"),
        )
        .where(is_object(F.col("element")))
    )
    return exploded.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        "sector_id",
        "slice_start",
        "slice_end",
        "fetched_at",
        *[string_field(F.col("element"), f"$.{f}").alias(f) for f in ARTICLE_FIELDS],
    )


def response_rejections(responses: DataFrame) -> DataFrame:
    """Responses that give no articles, with their reason: ``status``, ``not json`` or ``no articles``."""
    return (
        with_payload(responses)
        .where(F.col("reject_reason").isNotNull())
        .select("response_id", "sector_id", "slice_start", "slice_end", "status", "reject_reason", "body")
    )


def response_article_counts(responses: DataFrame) -> DataFrame:
    """Per response, the number of article rows it yields, computed without exploding."""
    p = with_payload(responses)
    fetched = F.coalesce(F.size(F.filter("articles", is_object)), F.lit(0))
    return p.select(
        "response_id", "sector_id", "slice_start", "slice_end", "fetched_at", "status",
        fetched.cast("long").alias("fetched"),
        F.col("reject_reason").isNotNull().alias("failed"),
    )
