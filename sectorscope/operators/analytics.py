"""Approximate reach, near-duplicate headlines and co-mention clusters."""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorscope.functions.text import words_text
from sectorscope.session import checkpoint_root
from sectorscope.sources.store import shared


def source_reach(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-empty sources per sector, compared without case (HyperLogLog++)."""
    src = F.lower(F.col("source"))
    return articles.groupBy("sector_id").agg(
        F.approx_count_distinct(F.when(src != "", src), rsd).cast("double").alias("sources_est")
    )


def token_subsets(tokens: Column, size: int) -> Column:
    """Hashes of all subsets of ``size`` tokens, each in the array's order; of all tokens if there are fewer."""
    n = F.size(tokens)

    def extend(chosen: list[Column], start: Column) -> Column:
        left = size - len(chosen)
        last = F.sequence(start, n - left)
        if left == 1:
            return F.transform(last, lambda i: F.xxhash64(F.array(*chosen, F.get(tokens, i))))
        return F.flatten(F.transform(last, lambda i: extend([*chosen, F.get(tokens, i)], i + 1)))

    return F.when(n >= size, extend([], F.lit(0))).otherwise(F.array(F.xxhash64(tokens)))


def _word_sets(articles: DataFrame) -> DataFrame:
    """Each article's week and distinct title words as ``tokens``, longest first; titles without words are left out."""
    words = F.array_distinct(F.filter(F.split(words_text(F.col("title")), " "), lambda t: t != ""))
    longest_first = F.transform(
        F.array_sort(F.transform(words, lambda t: F.struct((-F.length(t)).alias("l"), t.alias("t")))), lambda x: x["t"]
    )
    return articles.select(
        "sector_id", F.date_trunc("week", F.col("day")).cast("date").alias("week"), "article_id", "title_key",
        longest_first.alias("tokens"),
    ).where(F.size("tokens") > 0)


def _similar_sets(headlines: DataFrame, threshold: float) -> DataFrame:
    """Pairs of ``headlines`` of one sector and week whose ``tokens`` have a Jaccard similarity of at least ``threshold``.

    Every pair comes in both orders, a headline also with itself, with ``jaccard`` and all columns as ``_a`` and ``_b``. The
    search is exact. With words in one fixed order, longest first, two sets that similar share
    their first three common words among the first few words of each, so headlines meet in an
    equi-join on such triples, and long words keep the groups small. A pair is accepted only where it
    meets on its first common words, hence once.
    """
    # Different sets this similar have at least threshold / (1 - threshold) words in common.
    common = 3 if threshold >= 1 else max(1, min(3, int(threshold / (1 - threshold) + 1e-9)))
    n = F.size("tokens")
    head = F.slice("tokens", F.lit(1), (n - F.ceil(n * threshold - 1e-9) + common).cast("int"))
    keyed = shared(headlines.withColumn("head", head)).withColumn("h", F.explode(token_subsets(F.col("head"), common))).drop("head")
    key = ["sector_id", "week", "h"]
    a, b = (keyed.select(*key, *[F.col(c).alias(f"{c}_{side}") for c in headlines.columns if c not in key]) for side in "ab")
    both = F.array_intersect("tokens_a", "tokens_b")
    jaccard = F.size(both) / (F.size("tokens_a") + F.size("tokens_b") - F.size(both))
    return a.join(b, key).where((jaccard >= threshold) & (F.xxhash64(F.slice(both, 1, common)) == F.col("h"))).withColumn("jaccard", jaccard)


def near_duplicate_pairs(articles: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Headlines of one sector and week whose word sets have a Jaccard similarity of at least
    ``threshold`` while their exact duplicate keys differ.

    Copies of a headline are compared as one; afterwards each copy is linked to the smallest article of the other
    headline. The pairs of many headlines on one pattern grow with the square of their number;
    :func:`near_duplicate_headlines` counts them without listing them.
    """
    headlines = _word_sets(articles).groupBy("sector_id", "week", "title_key", "tokens").agg(
        F.array_sort(F.collect_list("article_id")).alias("ids")
    )
    first_a, first_b = F.get("ids_a", F.lit(0)), F.get("ids_b", F.lit(0))

    def link(x: Column, y: Column) -> Column:
        return F.struct(F.least(x, y).alias("article_id"), F.greatest(x, y).alias("near_article_id"))

    links = F.array_distinct(
        F.concat(F.transform("ids_a", lambda x: link(x, first_b)), F.transform("ids_b", lambda y: link(first_a, y)))
    )
    return (
        _similar_sets(headlines, threshold)
        .where((first_a < first_b) & (F.col("title_key_a") != F.col("title_key_b")))
        .select("sector_id", "week", F.explode(links).alias("link"), "jaccard")
        .select("sector_id", "week", "link.*", "jaccard")
    )


#: Headlines with more cores than this are compared pair by pair; at 0.8 those of 20 words or more.
MOST_CORES = 1500


def _most_missing(words: int, threshold: float) -> int:
    """How many of a headline's words a similar one may lack."""
    return max(i for i in range(words) if words - i >= threshold * words - 1e-9)


def _cores(whole: Column, hashes: Column, most: Column, deepest: int) -> Column:
    """All subsets of the words that lack up to ``most`` of them: structs of ``core``, a hash of the subset, and ``missing``.

    ``whole`` is the exclusive or of all word ``hashes``, so each word can be taken out again.
    """
    none = F.array().cast("array<struct<core:bigint,missing:int,next:int>>")

    def less_one(subset: Column) -> Column:
        later = F.when(subset["next"] < F.size(hashes), F.sequence(subset["next"], F.size(hashes) - 1))
        return F.transform(F.coalesce(later, F.array().cast("array<int>")), lambda i: F.struct(
            subset["core"].bitwiseXOR(F.get(hashes, i)).alias("core"), (subset["missing"] + 1).alias("missing"), (i + 1).alias("next")
        ))

    levels = [F.array(F.struct(whole.alias("core"), F.lit(0).alias("missing"), F.lit(0).alias("next")))]
    for missing in range(1, deepest + 1):
        levels.append(F.when(most >= missing, F.flatten(F.transform(levels[-1], less_one))).otherwise(none))
    return F.concat(*levels)


def _core_weights(longest: int, deepest: int, threshold: float) -> list[int]:
    """What a common core of ``k`` words adds to the number of similar pairs, for ``i`` and ``j`` words outside it.

    Two sets with ``c`` common words share ``C(c, k)`` cores of ``k`` words. With these weights the cores of a pair
    add up to 1 if ``c`` is at least the number of common words that the threshold asks for, else to 0.
    """
    def weight(k: int, i: int, j: int) -> int:
        needed = math.ceil(threshold * (2 * k + i + j) / (1 + threshold) - 1e-9)
        return (-1) ** (k - needed) * math.comb(k - 1, needed - 1) if k >= needed > 0 else 0

    return [weight(k, i, j) for k in range(longest + 1) for i in range(deepest + 1) for j in range(deepest + 1)]


def _met_in_cores(sets: DataFrame, longest: int, threshold: float) -> DataFrame:
    """For each core of each word set: ``id, links, centre``, the similar headlines it adds and one that leads to them all."""
    missing = [0, *(_most_missing(n, threshold) for n in range(1, longest + 1))]
    levels = range(max(missing) + 1)
    n = F.size("hashes")
    cores = sets.where(n <= longest).select(
        "id", "copies", n.alias("n"), F.explode(_cores(F.col("whole"), F.col("hashes"), F.get(F.lit(missing), n), max(missing))).alias("of")
    ).select("id", "copies", "of.core", "of.missing", (F.col("n") - F.col("of.missing")).alias("k"))
    met = cores.groupBy("core").agg(
        F.count("*").alias("sets"),
        *[F.sum(F.when(F.col("missing") == j, F.col("copies")).otherwise(0)).alias(f"copies_{j}") for j in levels],
        *[F.min(F.when(F.col("missing") == j, F.col("id"))).alias(f"first_{j}") for j in levels],
    ).where("sets > 1")
    # The headline with the fewest words outside the core is similar to every one that has a similar one here.
    first = F.coalesce(*[F.when(F.col(f"first_{j}").isNotNull(), F.struct(F.col(f"first_{j}").alias("id"), F.lit(j).alias("missing"))) for j in levels])
    weights = F.lit(_core_weights(longest, max(missing), threshold))
    at = (F.col("k") * len(levels) + F.col("missing")) * len(levels)
    links = [F.get(weights, at + j) * (F.col(f"copies_{j}") - F.when(F.col("missing") == j, F.col("copies")).otherwise(0)) for j in levels]
    similar = F.col("k") >= threshold * (F.col("k") + F.col("missing") + F.col("first.missing")) - 1e-9
    return cores.join(met.withColumn("first", first), "core").select(
        "id", functools.reduce(operator.add, links).alias("links"),
        F.when(similar | (F.col("first.id") == F.col("id")), F.col("first.id")).alias("centre"),
    )


def near_duplicate_headlines(articles: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Groups of headlines of one sector and week that share most words: ``sector_id, week, article_id, group_id, links``.

    Two headlines are similar if their word sets have a Jaccard similarity of at least ``threshold``. ``links`` counts
    the similar headlines whose exact duplicate keys differ, and ``group_id`` is the smallest article that
    similar headlines lead to. ``articles`` are deduplicated, so few of a week share a key.

    Headlines on one pattern are all similar to each other, so their pairs are never listed. Similar headlines meet
    in the words they have in common, their core. Each core counts its headlines and names one that the similar
    ones are linked to, so the work grows with the number of headlines. Both results are exact.
    """
    def alike(other: Column) -> Column:
        both = F.size(F.array_intersect("tokens", other))
        return both >= threshold * (F.size("tokens") + F.size(other) - both) - 1e-9

    same_key = F.collect_list("tokens").over(Window.partitionBy("sector_id", "week", "title_key"))
    titles = _word_sets(articles).withColumn("same_key", same_key).withColumn("same_key", F.size(F.filter("same_key", alike)))
    hashes = F.transform("tokens", lambda t: F.xxhash64(t))
    sets = shared(
        titles.groupBy("sector_id", "week", "tokens")
        .agg(F.min("article_id").alias("id"), F.count("*").alias("copies"), F.collect_list(F.struct("article_id", "same_key")).alias("articles"))
        .withColumn("hashes", hashes)
        .withColumn("whole", F.aggregate("hashes", F.xxhash64("sector_id", "week"), lambda x, h: x.bitwiseXOR(h)))
    )
    longest = next(n for n in range(1, 200) if n == 199 or sum(
        math.comb(n + 1, i) for i in range(_most_missing(n + 1, threshold) + 1)) > MOST_CORES)
    long = _similar_sets(
        sets.where(F.size("tokens") >= threshold * (longest + 1) - 1e-9).select("sector_id", "week", "tokens", "id", "copies"), threshold
    ).where((F.col("id_a") != F.col("id_b")) & (F.greatest(F.size("tokens_a"), F.size("tokens_b")) > longest))
    ends = F.array(F.struct(F.col("copies_b").alias("links"), F.col("id_b").alias("centre")), F.struct(F.lit(0).cast("long").alias("links"), F.col("id_a").alias("centre")))
    linked = shared(
        _met_in_cores(sets, longest, threshold).union(long.select(F.col("id_a"), F.inline(ends)))
        .groupBy("id").agg(F.sum("links").alias("links"), F.collect_set("centre").alias("centres"))
        .withColumn("centre", F.array_min("centres"))
    )
    edges = shared(linked.select(F.col("centre").alias("src"), F.explode("centres").alias("dst")).where("src != dst").distinct())
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    components = connected_components(articles.sparkSession, edges, nodes).withColumnRenamed("name", "centre")
    named = shared(
        sets.select("sector_id", "week", "id", "copies", "articles").join(linked.drop("centres"), "id", "left").join(components, "centre", "left")
        .withColumn("component", F.coalesce("component", "centre", "id"))
    )
    groups = named.groupBy("component").agg(F.min("id").alias("group_id"))
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - F.col("same_key")
    return named.join(groups, "component").select("sector_id", "week", "group_id", "links", "copies", F.inline("articles")).select(
        "sector_id", "week", "article_id", "group_id", links.alias("links"))


def connected_components(spark: SparkSession, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components of an undirected graph by min-label propagation with pointer jumping.

    ``nodes`` has ``name``; ``edges`` has ``src, dst``. Every node ends with ``component``, the
    smallest name in its component. Each round's labels are checkpointed to the shared
    checkpoint folder, cutting the lineage so a lost executor recomputes one round only.
    """
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    both = shared(edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    labels = nodes.select("name", F.col("name").alias("component")).checkpoint()
    while True:
        pulled = both.join(labels.withColumnRenamed("name", "src"), "src").select(F.col("dst").alias("name"), "component")
        step = labels.unionByName(pulled).groupBy("name").agg(F.min("component").alias("component"))
        hop = step.alias("x").join(step.alias("y"), F.col("x.component") == F.col("y.name"), "left").select(
            F.col("x.name").alias("name"), F.least(F.col("x.component"), F.coalesce(F.col("y.component"), F.col("x.component"))).alias("component")
        )
        nxt = hop.checkpoint()
        changed = nxt.join(labels.withColumnRenamed("component", "old"), "name").where(F.col("component") != F.col("old")).limit(1).count()
        labels = nxt
        if changed == 0:
            return labels


def mention_components(spark: SparkSession, relevant: DataFrame) -> DataFrame:
    """Companies named together in relevant headlines, grouped into connected clusters."""
    names = F.array_distinct(
        F.filter(F.transform("empresas", lambda x: F.lower(F.trim(x))), lambda x: x.isNotNull() & (x != ""))
    )
    per_article = shared(relevant.select(names.alias("names")).where(F.size("names") > 0).distinct())
    nodes = per_article.select(F.explode("names").alias("name")).distinct()
    star = per_article.where(F.size("names") > 1).select(
        F.array_min("names").alias("src"), F.explode("names").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()
    labels = connected_components(spark, star, nodes)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("name", "component", "size")
