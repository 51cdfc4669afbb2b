"""URL rules and learnt templates, on invented URLs."""

from cohortlab.llm.url_filter import judged_urls

RULES = {"net/": "block", "shop.net/en/": "allow", "blog.org/tag/spam": "block"}
PAGES = "page_id BIGINT, url STRING, host STRING, page STRING"


def _judged(spark, urls):
    rows = [(i, u, None, None) for i, u in enumerate(urls)]
    return {r.page_id: r for r in judged_urls(spark.createDataFrame(rows, PAGES), RULES).collect()}


def test_rules_fit_hosts_and_their_subdomains(spark):
    urls = ["http://WWW.Shop.NET/en/1?x=/de/", "https://shop.net/de/#a", "http://ashop.net/en/", "http://net/", "http://net",
            "http://planet/", None, "no scheme/a", "", "a://b.org//x/", "http://shop.net?u=http://c.org/"]
    found = _judged(spark, urls)
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(len(urls))] == [
        ("www.shop.net", "/en/1", "shop.net/en/", "allow"), ("shop.net", "/de/", "net/", "block"),
        ("ashop.net", "/en/", "net/", "block"), ("net", "/", "net/", "block"), ("net", "", None, "allow"),
        ("planet", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b.org", "//x/", None, "allow"), ("shop.net", "", None, "allow")]


def test_templates_learn_from_rules(spark):
    """Tag pages are mostly blocked by name, so those with other names go too; articles stay."""
    urls = [f"http://blog.org/tag/spam{i}/page" for i in range(60)] + ["http://blog.org/tag/pills/page"]
    urls += [f"http://blog.org/post/{i}" for i in range(60)] + ["http://blog.org/" + "a/" * 3000]
    found = _judged(spark, urls)
    assert found[60].rule is None and (found[60].template, found[60].verdict) == ("/tag/*/page", "block")
    assert found[61].template == "/post/*" and {found[i].verdict for i in range(61, 122)} == {"allow"}
    assert len(found) == len(urls)


def test_similar_branches_are_merged(spark):
    rules = {f"x.org/{part}/bad": "block" for part in ("a", "b")} | {f"x.org/{part}/good": "allow" for part in ("a", "b", "c")}
    urls = [f"http://x.org/{part}/{kind}{i}" for part in "ab" for kind in ("bad", "good") for i in range(40)]
    urls += [f"http://x.org/c/good{i}" for i in range(80)] + [f"http://x.org/d/{i}" for i in range(80)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING")
    templates = {r.template for r in judged_urls(pages, rules).select("template").distinct().collect()}
    assert templates == {"/a|b/*", "/c/*", "/d/*"}


def test_no_pages(spark):
    assert judged_urls(spark.createDataFrame([], PAGES), RULES).count() == 0
