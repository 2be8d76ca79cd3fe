"""Judging urls by rules, and by the words in their host and path where no rule fits.

Host names run words together. Each name is split into the words that are most probable under word
counts from all urls and page titles (unigram Viterbi). A multinomial naive Bayes model then scores
the words of host and path.

There are no labels, so the model learns in two steps. Hosts with a word of the seed list are the first examples
of unwanted sites. The first model never sees the seed words, so it must tell the examples by their other words.
What it finds unwanted is what the second model learns from. Hosts with a seed word get the benefit of the
doubt there, and stay examples unless their other words speak clearly against it. The second model sees all
words, so a seed word counts for as much as the company it keeps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sectorscope.llm.tables import read_text_table, written
from sectorscope.sources.tables import broadcast_bounded

#: Words that mark a host as a first example of an unwanted site.
UNWANTED = ["ads", "adult", "bets", "casino", "escort", "lottery", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx"]
#: Odds that a host with a seed word is unwanted, before its other words are heard.
SEED_ODDS = 9
#: Longest word that a name is split into.
LONGEST = 20
#: Whole names count as words too, but a word must occur this often before names are split at it.
MIN_COUNT = 3


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(urls: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``ruling``: the longest of ``rules (rule, verdict)`` that fits, or null.

    A rule is a host and the start of a path. It fits that host and its subdomains. Hosts are matched
    once each, by an equi-join of their endings.
    """
    spark = urls.sparkSession
    table = spark.createDataFrame([(r.partition("/")[0], "/" + r.partition("/")[2], r, v) for r, v in rules],
                                  "ending string, start string, rule string, verdict string")
    labels = F.split("host", r"\.")
    endings = urls.select("host").distinct().select(
        "host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("ending"))
    fitting = endings.join(broadcast_bounded(table), "ending").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct(F.length("rule").alias("size"), "rule", "start", "verdict")), asc=False).alias("rules"))
    joined = urls.join(broadcast_bounded(fitting), "host", "left")
    best = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    return joined.withColumn("best", F.get(best, 0)).select(
        *urls.columns, F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruling"))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words of a name. Letters outside any known word cost more than any word."""
    unknown = math.log(total + 1) + 5
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = [(best[end - 1][0] + unknown, end - 1)]
        for start in range(max(0, end - LONGEST), end):
            if count := counts.get(name[start:end]):
                ways.append((best[start][0] + math.log((total + 1) / count), start))
        best.append(min(ways))
    words, end, loose = [], len(name), ""
    while end:
        start = best[end][1]
        if name[start:end] in counts:
            words += [loose, name[start:end]] if loose else [name[start:end]]
            loose = ""
        else:
            loose = name[start:end] + loose
        end = start
    return [w for w in [*words, loose] if w][::-1]


def segment_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name, parts`` for distinct names, split by the counts in ``words (word, n)``.

    A name meets the words that it contains in a join on its substrings, so the vocabulary may be of any size.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    starts = F.sequence(F.lit(1), F.length("name"))
    sizes = F.sequence(F.lit(2), F.lit(LONGEST))
    inside = F.flatten(F.transform(starts, lambda i: F.transform(sizes, lambda n: F.substring(F.col("name"), i, n))))
    found = names.select("name", F.explode(F.array_distinct(inside)).alias("word")).join(words, "word").groupBy("name").agg(
        F.collect_list(F.struct("word", "n")).alias("known"))

    @arrow_udf("array<string>")
    def parts(name: pa.Array, known: pa.Array) -> pa.Array:
        rows = zip(name.to_pylist(), known.to_pylist(), strict=True)
        return pa.array([split_name(n, {w["word"]: w["n"] for w in k or []}, total) for n, k in rows], pa.list_(pa.string()))

    return names.join(found, "name", "left").select("name", parts("name", "known").alias("parts"))


def score_words(kinds: DataFrame, bad: Column, words: Column) -> DataFrame:
    """Add naive Bayes log odds of ``bad`` to ``kinds (host, path_words, pages, words)``.

    ``evidence`` is what the words say, and ``odds`` also heeds how common bad pages are. Learns from the ``words`` of all rows, each counted once for every page. Without bad rows nothing is bad.
    """
    in_bad = F.when(bad, F.col("pages")).otherwise(0)
    sizes = kinds.agg(F.sum(in_bad).alias("bad"), F.sum(F.col("pages") - in_bad).alias("good")).first()
    if not sizes["bad"]:
        return kinds.withColumns({"evidence": F.lit(0.0), "odds": F.lit(-1.0)})
    terms = written(kinds.select(F.explode(words).alias("word"), "pages", in_bad.alias("in_bad")).groupBy("word").agg(
        F.sum("in_bad").alias("bad"), F.sum(F.col("pages") - F.col("in_bad")).alias("good")))
    sums = terms.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                     F.count("*").alias("words")).first()
    odds = F.ln((F.col("bad") + 1) / (sums["bad"] + sums["words"])) - F.ln((F.col("good") + 1) / (sums["good"] + sums["words"]))
    start = math.log(sizes["bad"] / max(sizes["good"], 1))
    scored = kinds.select("host", "path_words", F.explode(words).alias("word")).join(
        terms.select("word", odds.alias("odds")), "word").groupBy("host", "path_words").agg(F.sum("odds").alias("sum"))
    evidence = F.coalesce("sum", F.lit(0.0))
    return kinds.join(scored, ["host", "path_words"], "left").select(*kinds.columns, evidence.alias("evidence"), (evidence + start).alias("odds"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """A verdict for every row of ``pages (page_id, url, html)``.

    Returns ``page_id, host, path, rule, verdict``: ``allow`` or ``block`` by the longest fitting rule, or else by
    the model. Urls that are null or have no ``://`` have no words and are allowed unless most sites are
    unwanted. Equal urls get equal verdicts.
    """
    title = F.regexp_extract("html", r"(?s)<title>(.*?)</title>", 1)
    urls = written(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), title.alias("title")))
    spoken = urls.select(F.explode(F.concat(_words(F.col("path")), _words(F.coalesce("title", F.lit("")))))  .alias("word"))
    hosts = urls.groupBy("host").agg(F.count("*").alias("pages"))
    named = written(hosts.select("host", "pages", F.explode(_words(F.col("host"))).alias("name")))
    counts = spoken.groupBy("word").agg(F.count("*").alias("n")).union(named.groupBy("name").agg(F.sum("pages"))).groupBy("word").agg(
        F.sum("n").alias("n"))
    vocabulary = written(counts.where((F.col("n") >= MIN_COUNT) & (F.length("word") > 1)))
    split = segment_names(named.select("name").distinct(), vocabulary)
    host_words = written(named.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("parts")).alias("words")))

    # Urls with the same host and path words are alike, and are scored once.
    keyed = urls.withColumn("path_words", F.array_join(F.array_distinct(_words(F.col("path"))), " "))
    kinds = keyed.groupBy("host", "path_words").agg(F.count("*").alias("pages")).join(host_words, "host", "left")
    words = F.concat(F.coalesce("words", F.array().cast("array<string>")), F.filter(F.split("path_words", " "), lambda w: w != ""))
    kinds = written(kinds.select("host", "path_words", "pages", words.alias("words")))
    seeds = F.array(*[F.lit(w) for w in unwanted]).cast("array<string>")
    seeded = F.arrays_overlap("words", seeds)
    first = score_words(kinds, seeded, F.array_except("words", seeds))
    found = (F.col("odds") > 0) | (seeded & (F.col("evidence") > -math.log(SEED_ODDS)))
    examples = written(first.select(*kinds.columns, found.alias("found")))
    scored = written(score_words(examples, F.col("found"), F.col("words")).select("host", "path_words", "odds"))
    judged = with_rule(keyed, rules).join(broadcast_bounded(scored), ["host", "path_words"], "left")
    model = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruling", model).alias("verdict"))


def urls_query(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for all pages, with site rules that go before the model."""
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    return judge_urls(read_text_table(spark, root, "pages"), rules)
