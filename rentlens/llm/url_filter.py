"""Allow or block web pages by their addresses, in DataFrame functions alone.

Rules decide the addresses they fit.  Their verdicts are also the labels of a template
tree that judges the rest: per host, paths are generalised level by level.  A segment
without labels that holds few of its branch's pages becomes a wildcard.  Labelled segments
join it if their branch has several of them and their share of blocked pages doesn't differ
from the branch's: a single one tells nothing about its siblings.  An address is
blocked if the labelled pages of its template are, beyond a prior that favours allowing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rentlens.session import materialize

#: Levels of a path that templates tell apart; deeper segments form one more.
LEVELS = 4
#: Share of its branch's pages, and number of pages, that a segment needs to stand for itself.
LEAST_SHARE, LEAST_PAGES = 0.02, 5
#: Labelled segments that a branch needs before they speak for those without labels.
LEAST_LABELLED = 5
#: Labelled pages that the prior counts as, and its share of blocked ones.
PRIOR_PAGES, PRIOR_SHARE = 2.0, 0.1

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; empty without ``://``."""
    place = F.instr(url, "://")
    rest = F.when(place > 0, F.substring(url, place + 3, F.length(url)))
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.com/en/``, that fits a host and path; else null.

    A rule fits its host and all subdomains of it, where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(f"/{start}"))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_templates(paths: DataFrame) -> DataFrame:
    """Add column template to rows of (host, path, pages, labelled, blocked)."""
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", LEVELS + 1)
    paths = materialize(paths.withColumn("template", F.col("host")))
    for level in range(LEVELS + 1):
        paths = paths.withColumn("segment", F.coalesce(F.get(segments, F.lit(level)), F.lit("")))
        sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
        branches = paths.groupBy("template", "segment").agg(*sums)
        whole = branches.groupBy("template").agg(
            F.sum("pages").alias("all_pages"), F.count_if(F.col("labelled") > 0).alias("known"), F.try_divide(F.sum("blocked"), F.sum("labelled")).alias("share"))
        # A branch is like its siblings if its blocked share lies within two deviations.
        gap = F.abs(F.try_divide("blocked", "labelled") - F.col("share"))
        alike = gap <= 2 * F.sqrt(F.try_divide(F.col("share") * (1 - F.col("share")), F.col("labelled")))
        rare = (F.col("pages") < LEAST_PAGES) | (F.col("pages") < LEAST_SHARE * F.col("all_pages"))
        merged = F.when(F.col("labelled") > 0, (F.col("known") >= LEAST_LABELLED) & alike).otherwise(rare)
        names = branches.join(whole, "template").select("template", "segment", F.when(
            (F.col("segment") != "") & merged, "*").otherwise(F.col("segment")).alias("name"))
        # Each level reads the one before twice, so it is written down.
        paths = materialize(paths.join(names, ["template", "segment"]).withColumn(
            "template", F.concat_ws("/", "template", "name")).drop("segment", "name"))
    return paths


def filter_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, template, blocked_share) for each row of ``pages``.

    ``rules`` maps rules to ``allow`` or ``block``.  Null and malformed addresses have an
    empty host and path, share one template without labels, and are allowed.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocking = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    paths = rows.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("rule").alias("labelled"),
        F.sum(F.coalesce(blocking, F.lit(False)).cast("long")).alias("blocked"))
    paths = path_templates(paths)
    shares = paths.groupBy("template").agg(
        ((F.sum("blocked") + PRIOR_PAGES * PRIOR_SHARE) / (F.sum("labelled") + PRIOR_PAGES)).alias("blocked_share"))
    judged = paths.join(shares, "template").select("host", "path", "template", "blocked_share")
    block = F.when(F.col("rule").isNull(), F.col("blocked_share") > 0.5).otherwise(blocking)
    return rows.join(judged, ["host", "path"]).select(
        "id", "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict"),
        "template", "blocked_share")


#: What the report blocks and allows beside what the templates find.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_report(pages: DataFrame) -> DataFrame:
    """Verdict on every page by its address."""
    return filter_urls(pages, RULES).withColumnRenamed("id", "page_id")
