import duckdb

from rsvpflow.llm.url_rules import URL_RULES_SQL, judge_urls, standard_rules

URLS = [None, "", "no scheme", "http://", "https://example.net", "https://example.net/en/x", "https://a.b.example.net/en/",
        "https://EXAMPLE.com/de/1?x=/#y", "https://badexample.com/de/1", "ftp://x.org/fr/a", "ftp://x.org/frx", "http://org/fr/",
        "http://net?/en/", "x://y.net/a://b.org/fr/", "http://net./", "http://.net/", "HTTP://Ünï.net/é", "http://a.net\n/x"]


def rows(df):
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in df.collect()}


def brute_force(urls, rules):
    out = {}
    for i, url in urls:
        rest = (url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, verdict, rule = max(fits, default=(0, "allow", None))
        out[i] = (host, path, rule, verdict)
    return out


def test_standard_rules_on_odd_urls(spark):
    urls = list(enumerate(URLS))
    pages = spark.createDataFrame(urls, "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS key", "2 AS range")
    rules = [tuple(r) for r in standard_rules(pages).collect()]
    assert rows(judge_urls(pages, standard_rules(pages))) == brute_force(urls, rules)


def test_nested_rules_and_a_hot_host(spark):
    hosts = ["a.com", "b.a.com", "c.b.a.com", "aa.com", "com", "x.c.b.a.com", "b-a.com", "z.de"]
    urls = [(i, f"http://{hosts[i % 8]}/{'abc'[i % 3]}/{i % 5}") for i in range(400)] + [(1000 + i, "http://hot.b.a.com/a/1") for i in range(500)]
    rules = [("a.com", "/", "block"), ("b.a.com", "/a", "allow"), ("b.a.com", "/a/1", "block"), ("c.b.a.com", "/", "allow"), ("com", "/c/", "block")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    assert rows(judge_urls(pages, table)) == brute_force(urls, rules)
    assert judge_urls(pages.limit(0), table).collect() == []
    assert {r[3] for r in rows(judge_urls(pages, table.limit(0))).values()} == {"allow"}


def test_table_matches_sql(spark, small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{small}/pages.parquet'")
    want = {r[0]: tuple(r[1:]) for r in con.execute(URL_RULES_SQL).fetchall()}
    pages = spark.read.parquet(f"{small}/pages.parquet")
    assert rows(judge_urls(pages, standard_rules(pages))) == want
