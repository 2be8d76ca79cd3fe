from sectorscope.llm.urls import judge_urls, with_rule


def _pages(spark, urls):
    return spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")


def test_company_decides_over_seed_words(spark):
    # Made-up sites: those with "casino" share "jackpot" and "bonus"; one site has a seed word among words of good sites.
    urls = [f"http://casino-{w}.example.com/bonus/jackpot/{i}" for w in ("red", "blue") for i in range(10)]
    urls += [f"http://{w}-garden.example.com/plants/roses/{i}" for w in ("red", "blue", "green") for i in range(40)]
    urls += ["http://lucky.example.com/bonus/jackpot/", "http://poker-garden.example.com/plants/roses/", "http://blue.example.com/"]
    got = {r.page_id: r.verdict for r in judge_urls(_pages(spark, urls), [("net/", "block")]).collect()}
    assert [got[i] for i in range(140)] == ["block"] * 20 + ["allow"] * 120
    assert [got[i] for i in (140, 141, 142)] == ["block", "allow", "allow"]


def test_few_or_no_urls_are_judged(spark):
    assert judge_urls(_pages(spark, []), [("net/", "block")]).count() == 0
    assert [r.verdict for r in judge_urls(_pages(spark, [None, "http://a.example.com/"]), [("net/", "block")]).collect()] == ["allow"] * 2


def test_rules_match_a_plain_version(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    hosts = ["example.net", "a.example.net", "xexample.net", "net", "example.com", "b.example.com", "org", "x.org", "xorg", ""]
    rows = [(h, p) for h in hosts for p in ("", "/", "/en/", "/en", "/en/x", "/de/", "/fr/a", "/FR/")]

    def plain(host, path):
        fits = [(len(r), r, v) for r, v in rules
                if f".{host}".endswith("." + r.split("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        return max(fits)[1:] if fits else (None, None)

    got = with_rule(spark.createDataFrame(rows, "host string, path string"), rules).collect()
    assert len(got) == len(rows) and all((r.rule, r.ruling) == plain(r.host, r.path) for r in got)


def test_rules_fit_hosts_with_very_many_labels(spark):
    deep = "a." * 1500 + "example.net"
    urls = spark.createDataFrame([(deep, "/en/x"), (deep, "/"), ("notexample.net", "/en/"), ("", "")], "host string, path string")
    rules = [("net/", "block"), ("example.net/en/", "allow")]
    got = {(r.host[-14:], r.path): (r.rule, r.ruling) for r in with_rule(urls, rules).collect()}
    assert got == {
        (deep[-14:], "/en/x"): ("example.net/en/", "allow"), (deep[-14:], "/"): ("net/", "block"),
        ("notexample.net", "/en/"): ("net/", "block"), ("", ""): (None, None),
    }
