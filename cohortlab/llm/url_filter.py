"""URL filter: given rules first, then templates of paths that rules have mostly blocked.

For each host a tree of path templates grows from the root.  At every node, segments that many pages
share stay as they are, all others (numbers, titles) become a wildcard.  Branches of one node whose shares
of blocked pages do not differ significantly are merged, and so are the trees below them.  What the
rules decide labels the pages; a template is rejected when its smoothed share of blocked pages is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.corpus import saved

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LEVELS = 8
MIN_PAGES, MIN_SHARE = 5, 0.02
SIMILAR = 1.36  # Hoeffding's bound at 5 %, times the sum of both 1 / sqrt(labelled pages)
PURE = 0.9
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both are empty for a null URL or one without ://."""
    rest = F.expr(f"if(locate('://', {url}) > 0, substring({url}, locate('://', {url}) + 3), '')")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest rule (host and start of the path) that fits a host or one of its parent domains, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        ours = (F.col(host) == domain) | F.col(host).endswith("." + domain)
        fits.append(F.when(ours & F.col(path).startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(pages: DataFrame) -> DataFrame:
    """Pages (page, host, path, blocked: 1, 0 or null) with the template of each path.

    Templates describe up to eight segments; a longer path ends in **, which stands for all others.
    """
    rows = saved(pages.select("page", "host", "blocked", F.lit("").alias("template"),
                              F.split(F.regexp_replace("path", "^/|/$", ""), "/").alias("segments")), "paths")
    levels = min(LEVELS, rows.agg(F.max(F.size("segments"))).first()[0] or 0)
    for level in range(levels):
        rows = saved(_grown(rows.withColumn("segment", F.get("segments", F.lit(level)))), "paths")
    return rows.select("page", "host", "blocked", F.when(
        F.size("segments") > LEVELS, F.concat("template", F.lit("/**"))).otherwise(F.col("template")).alias("template"))


def _grown(rows: DataFrame) -> DataFrame:
    """Add one segment, a wildcard or a class of merged segments to every template that goes on."""
    node = ["host", "template"]
    counts = saved(rows.where("segment IS NOT NULL").groupBy(*node, "segment").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("labelled"), F.sum("blocked").alias("blocked")), "segments")
    size = counts.groupBy(*node).agg(F.sum("pages").alias("all_pages"))
    common = counts.where(F.col("pages") >= MIN_PAGES)
    kept = common.join(size, node).where(F.col("pages") >= MIN_SHARE * F.col("all_pages")).select(*counts.columns)
    # A node keeps at most 1 / MIN_SHARE segments, so its windows are short.
    ranked = Window.partitionBy(*node).orderBy("share", "segment")
    share, labelled = F.lag("share").over(ranked), F.lag("labelled").over(ranked)
    apart = F.col("share") - share > SIMILAR * (1 / F.sqrt("labelled") + 1 / F.sqrt(labelled))
    run = F.sum(F.when(apart, 1).otherwise(0)).over(ranked)
    alike = kept.where("labelled > 0").withColumn("share", F.col("blocked") / F.col("labelled")).withColumn("run", run)
    merged = alike.groupBy(*node, "run").agg(F.sort_array(F.collect_list("segment")).alias("segments")).select(
        *node, F.explode("segments").alias("segment"), F.array_join("segments", "|").alias("branch"))
    branches = merged.union(kept.where("labelled = 0").select(*node, "segment", F.col("segment").alias("branch")))
    branch = F.concat("template", F.lit("/"), F.coalesce("branch", F.lit("*")))
    return rows.join(branches, [*node, "segment"], "left").select(
        "page", "host", "blocked", F.when(F.col("segment").isNull(), F.col("template")).otherwise(branch).alias("template"), "segments")


def judged_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, template, verdict) for every row of pages (page_id, url).

    rules maps a host and the start of a path, such as ``example.com/ads/``, to block or allow; it is a short
    list, and the longest one that fits decides.  Other pages are blocked only if their template is
    mostly blocked where rules decide; without such pages it is allowed.
    """
    host, path = host_and_path("url")
    parsed = saved(pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", matching_rule("host", "path", rules).alias("rule")).withColumn("page", F.monotonically_increasing_id()), "urls")
    verdict = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(v)) for rule, v in rules.items()), F.lit(None).cast("string"))
    ruled = parsed.withColumn("ruled", verdict)
    found = path_templates(ruled.withColumn("blocked", (F.col("ruled") == "block").cast("int")))
    purity = found.groupBy("host", "template").agg(
        ((F.coalesce(F.sum("blocked"), F.lit(0)) + 1) / (F.count("blocked") + 2)).alias("purity"))
    learnt = F.when(F.col("purity") >= PURE, "block").otherwise("allow")
    return ruled.join(found.select("page", "template"), "page").join(purity, ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "template", "purity")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judged_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), RULES)
