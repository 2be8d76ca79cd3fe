"""Registry companies that relevant news names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.text import words_text
from sectorscope.operators.registry import size_class


def watchlist(relevant: DataFrame, branches: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per sector and company with a branch whose trade name is in the sector's relevant news.

    ``relevant`` has ``sector_id, article_id, day, tipo, empresas``; ``branches`` has ``sector_id, cnpj_basico, cnpj_ordem,
    nome_fantasia`` of the sectors' active establishments. Names are compared as words, without case and punctuation.

    Many companies can share a name and many articles can repeat it, so companies are never joined to articles.
    Articles are summed up once for each set of names that some company has, and companies look up their set.
    """
    mentions = relevant.select("sector_id", "article_id", "day", "tipo", F.explode("empresas").alias("name")).select(
        "sector_id", words_text(F.col("name")).alias("name"), "article_id", "day", "tipo"
    ).where("name != ''").distinct()
    named = mentions.select("sector_id", "name").distinct().withColumn("mentioned", F.lit(True))
    trade_name = branches.withColumn("name", words_text(F.col("nome_fantasia")))
    found = F.collect_set(F.when(F.col("mentioned"), F.col("name")))
    listed = (
        trade_name.join(named, ["sector_id", "name"], "left")
        # First one row for each establishment, so a repeated one counts once.
        .groupBy("sector_id", "cnpj_basico", "cnpj_ordem").agg(found.alias("names"))
        .groupBy("sector_id", "cnpj_basico").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("names"), F.count("*").alias("branches")
        )
        .where(F.size("names") > 0)
    )
    news = (
        listed.select("sector_id", "names").distinct().withColumn("name", F.explode("names"))
        .join(mentions, ["sector_id", "name"])
        .groupBy("sector_id", "names", "article_id").agg(F.max("day").alias("day"), F.collect_set("tipo").alias("tipos"))
        .groupBy("sector_id", "names").agg(
            F.count("*").alias("articles"), F.max("day").alias("last_day"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("tipos")))).alias("tipos"),
        )
    )
    registered = companies.select("cnpj_basico", "razao_social", size_class("porte").alias("size_class")).dropDuplicates(["cnpj_basico"])
    return listed.join(news, ["sector_id", "names"]).join(registered, "cnpj_basico", "left").select(
        "sector_id", "cnpj_basico", "razao_social", "size_class", "names", "articles", "last_day", "tipos", "branches"
    )
