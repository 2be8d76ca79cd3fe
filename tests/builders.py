"""Small hand-built inputs for rule tests. Titles, replies and registry rows are made up."""

from sectorscope.sources.schemas import SCHEMAS


def articles(spark, rows):
    """Rows of (article_id, sector_id, title, seendate[, domain, source_country])."""
    full = []
    for r in rows:
        aid, sector, title, seen = r[:4]
        domain = r[4] if len(r) > 4 else f"site{aid}.example"
        country = r[5] if len(r) > 5 else "BR"
        full.append((aid, sector, title, seen, domain, f"https://{domain}/{aid}", "Portuguese", country, None))
    return spark.createDataFrame(full, SCHEMAS["news_articles"])


def sectors(spark, ids=("saude", "educacao", "agro")):
    return spark.createDataFrame(
        [(s, s.title(), "#000000", [s], "BR", i) for i, s in enumerate(ids)], SCHEMAS["sector_config"]
    )


def replies(spark, rows):
    """Rows of (batch_id, sector_id, titles, reply[, replied_at])."""
    import datetime as dt

    out = [(b, s, t, r, rest[0] if rest else dt.datetime(2026, 7, 1)) for b, s, t, r, *rest in rows]
    return spark.createDataFrame(out, SCHEMAS["classifier_replies"])
