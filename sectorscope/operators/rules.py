"""Headline rules that stand in for the hosted classifier, and exact text extractions.

* ``classify_events``: relevance and one of seven event types from a headline alone, by an
  ordered rule table compiled into one ``CASE`` expression (first matching rule wins).
* ``deal_value``: the leftmost explicit amount such as ``R$ 180 milhões``.
* ``company_mentions`` / ``sector_keyword_match``: whole-word or whole-phrase matches, done as an
  equi-join between a title's word n-grams and a name table instead of comparing every title
  with every name.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.text import padded_words, word_ngrams, words_text
from sectorscope.sources.store import shared
from sectorscope.sources.tables import broadcast_bounded

# Event-type rules, tried in this order on the normalised headline (lower case, words separated by
# single spaces). Each pattern is anchored at the start of a word; the first rule that matches
# gives the type, and a headline matching none is a "Tese" (an investment thesis or trend piece).
EVENT_RULES = [
    ("IPO", r"(^| )(oferta inicial de ações|oferta pública|ipo|abertura de capital|contrata bancos|estreia na bolsa)"),
    ("Distress", r"(^| )(recuperação judicial|atrasa pagamento|renegocia dívida|fecha unidades|após prejuízo|falência|calote|inadimpl|demite)"),
    ("M&A", r"(^| )(adquire|aquisição|compra|fusão|incorpora|vende participação|joint venture)"),
    ("Captação", r"(^| )(recebe aporte|aporte|levanta|rodada|emite debêntures|debêntures|capta)"),
    ("Regulatório", r"(^| )(obtém aprovação|aprovação|multad|agência reguladora|registro suspenso|autorização|regulament)"),
    ("Resultado", r"(^| )(lucro|lucra|receita|margem|resultado|faturamento|prejuízo|ebitda)"),
]

# Service pieces that are not business news about a sector: opinion columns, buying guides,
# tips and explainers (matched at the start of the normalised headline).
NOT_RELEVANT = r"^(opinião|como escolher|veja dicas|dicas|cinco perguntas|perguntas sobre|o que muda|entenda)( |$)"

# An explicit amount: "R$", optional spaces, a number (digits with optional '.' or ',' groups),
# optional spaces and a unit word, the unit compared without case and not followed by a letter.
DEAL_VALUE_PATTERN = r"R\$ *[0-9]+(?:[.,][0-9]+)* *(?iu:milhões|milhão|mi|bilhões|bilhão|bi|mil|M|B)(?!\p{L})"


def event_type(title: Column) -> Column:
    text = words_text(title)
    expr = F.lit("Tese")
    for tipo, pattern in reversed(EVENT_RULES):
        expr = F.when(text.rlike(pattern), F.lit(tipo)).otherwise(expr)
    return expr


def is_relevant(title: Column) -> Column:
    return ~F.coalesce(words_text(title).rlike(NOT_RELEVANT), F.lit(False))


def deal_value(title: Column) -> Column:
    return F.regexp_extract(title, DEAL_VALUE_PATTERN, 0)


def classify_events(clean: DataFrame) -> DataFrame:
    return clean.select(
        "article_id", "sector_id", "title", is_relevant(F.col("title")).alias("relevante"), event_type(F.col("title")).alias("tipo")
    )


def name_table(names: DataFrame, column: str) -> DataFrame:
    """Distinct normalised names (lower case, single spaces), empty ones excluded, with word counts."""
    norm = words_text(F.col(column))
    return (
        names.select(norm.alias("name"))
        .where(F.col("name") != "")
        .distinct()
        .withColumn("n_words", F.size(F.split("name", " ")))
    )


def name_matches(docs: DataFrame, id_col: str, text_col: str, names: DataFrame) -> DataFrame:
    """Pairs (id, name) where the normalised text contains the name as whole words.

    Each distinct text is searched once. Only word sequences that start with the first word of some name, and have
    the length of such a name, are built. Of the names, the few that occur in some text are then joined to the
    sequences, by broadcast while they are small, so a frequent name isn't shuffled once for each text.
    """
    texts = docs.select(id_col, words_text(F.col(text_col)).alias("text"))
    words = F.split("text", " ")
    starts = names.groupBy(F.substring_index("name", " ", 1).alias("word")).agg(F.collect_set("n_words").alias("lengths"))
    places = texts.select("text").distinct().select("text", F.posexplode(words).alias("at", "word"))
    sequences = places.join(broadcast_bounded(shared(starts)), "word").select("text", "at", F.explode("lengths").alias("n")).where(
        F.col("at") + F.col("n") <= F.size(words)
    )
    sequences = shared(sequences.select("text", F.array_join(F.slice(words, F.col("at") + 1, F.col("n")), " ").alias("name")).distinct())
    mentioned = shared(sequences.select("name").distinct().join(names.select("name"), "name", "left_semi"))
    found = shared(sequences.join(broadcast_bounded(mentioned), "name"))
    return texts.join(broadcast_bounded(found), "text").select(id_col, "name")


def max_name_words(names: DataFrame) -> int:
    """Longest name in words (one scalar; it bounds the n-grams generated per title)."""
    v = names.agg(F.max("n_words")).first()[0]
    return int(v or 1)


def company_mentions(clean: DataFrame, establishments: DataFrame) -> DataFrame:
    names = shared(name_table(establishments, "nome_fantasia"))
    return name_matches(clean, "article_id", "title", names)


def sector_keyword_match(clean: DataFrame, sectors: DataFrame) -> DataFrame:
    """Article-sector pairs where a sector keyword or phrase occurs in the title as whole words and
    the article's source country is the sector's country."""
    kw = sectors.select("sector_id", "country", F.explode("keywords").alias("kw")).select(
        "sector_id", "country", words_text(F.col("kw")).alias("name")
    ).where(F.col("name") != "")
    kw = kw.withColumn("n_words", F.size(F.split("name", " ")))
    longest = max_name_words(kw)
    words = F.split(words_text(F.col("title")), " ")
    grams = clean.where(F.col("source_country").isNotNull()).select(
        "article_id", "source_country", F.explode(F.array_distinct(word_ngrams(words, longest))).alias("name")
    )
    kw = broadcast_bounded(kw)
    joined = grams.join(kw, (grams["name"] == kw["name"]) & (grams["source_country"] == kw["country"]))
    return joined.select("article_id", "sector_id").distinct()


def keyword_yield(labelled: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per sector and keyword: articles with it in the title, relevant ones, and those with no other keyword.

    ``labelled`` has ``sector_id, title, relevante``. Each title is compared with its own sector's few keywords, and the
    set that it contains gives all three counts.
    """
    keywords = sectors.select("sector_id", F.explode("keywords").alias("keyword")).select(
        "sector_id", words_text(F.col("keyword")).alias("keyword")
    ).where("keyword != ''").distinct()
    listed = broadcast_bounded(keywords.groupBy("sector_id").agg(F.collect_list("keyword").alias("keywords")))
    title = padded_words(F.col("title"))
    found = F.filter("keywords", lambda k: F.contains(F.col("padded"), F.concat(F.lit(" "), k, F.lit(" "))))
    matched = labelled.select("sector_id", "relevante", title.alias("padded")).join(listed, "sector_id").select(
        "sector_id", "relevante", found.alias("found")
    )
    counts = matched.select("sector_id", "relevante", (F.size("found") == 1).alias("alone"), F.explode("found").alias("keyword")).groupBy(
        "sector_id", "keyword"
    ).agg(F.count("*").alias("articles"), F.count_if("relevante").alias("relevant"), F.count_if("alone").alias("sole"))
    number = [F.coalesce(c, F.lit(0)).alias(c) for c in ("articles", "relevant", "sole")]
    return keywords.join(counts, ["sector_id", "keyword"], "left").select("sector_id", "keyword", *number).withColumn(
        "share", F.when(F.col("articles") > 0, F.col("relevant") / F.col("articles")).otherwise(0.0)
    )


_COMPILED = [(t, re.compile(p)) for t, p in EVENT_RULES]
_NOT_RELEVANT = re.compile(NOT_RELEVANT)
_DEAL = re.compile(r"R\$ *[0-9]+(?:[.,][0-9]+)* *(?:milhões|milhão|mi|bilhões|bilhão|bi|mil|M|B)(?![^\W\d_])", re.IGNORECASE)


def _norm(text: str) -> str:
    return " ".join(re.sub(r"[^\w]|_", " ", text.lower()).split())


def rule_reply(titles: list[str]) -> str:
    """A classifier reply (JSON array text) for a batch of titles, built from the rule table.

    This is the default classifier of :func:`sectorscope.operators.classify.classify_pluggable`;
    callers plug in a client of a hosted model with the same contract instead.
    """
    out = []
    for t in titles:
        n = _norm(t)
        tipo = next((tp for tp, rx in _COMPILED if rx.search(n)), "Tese")
        m = _DEAL.search(t)
        out.append({"relevante": not _NOT_RELEVANT.search(n), "tipo": tipo, "empresas": [], "valor": m.group(0) if m else ""})
    return json.dumps(out, ensure_ascii=False)
