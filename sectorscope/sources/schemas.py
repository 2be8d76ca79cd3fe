"""Declared schemas of every input table. Inputs are never schema-inferred; codes stay strings."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T = StringType(), LongType(), IntegerType(), DateType(), TimestampType()

SCHEMAS = {
    "sector_config": _s(
        ("sector_id", S), ("nome", S), ("cor", S), ("keywords", ArrayType(S)), ("country", S), ("position", I)
    ),
    "cnae_buckets": _s(("sector_id", S), ("priority", I), ("prefix", S), ("label", S), ("code", S)),
    "report_versions": _s(("version_id", L), ("written_at", T), ("body", S)),
    "api_responses": _s(
        ("response_id", L), ("sector_id", S), ("slice_start", T), ("slice_end", T), ("fetched_at", T),
        ("status", I), ("body", S),
    ),
    "news_articles": _s(
        ("article_id", L), ("sector_id", S), ("title", S), ("seendate", S), ("domain", S), ("url", S),
        ("language", S), ("source_country", S), ("ingested_at", T),
    ),
    "classifier_replies": _s(
        ("batch_id", L), ("sector_id", S), ("titles", ArrayType(S)), ("reply", S), ("replied_at", T)
    ),
    "news_archive": _s(
        ("record_id", S), ("date", D), ("source_common_name", S), ("document_identifier", S),
        ("v2_themes", S), ("v2_persons", S), ("v2_organizations", S),
    ),
    "companies": _s(
        ("data", D), ("cnpj_basico", S), ("razao_social", S), ("natureza_juridica", S),
        ("capital_social", S), ("porte", S),
    ),
    "establishments": _s(
        ("data", D), ("cnpj_basico", S), ("cnpj_ordem", S), ("cnpj_dv", S), ("nome_fantasia", S),
        ("situacao_cadastral", S), ("data_situacao_cadastral", D), ("data_inicio_atividade", D),
        ("cnae_fiscal_principal", S), ("cnae_fiscal_secundaria", S), ("uf", S), ("municipio", S),
    ),
}
