"""URL rules that also reach the aliases of a page.

A page is an alias of another if one redirects to the other (a refresh tag) or
names it as its canonical address.  Aliases form the connected components of
that graph.  A url that no rule fits follows its component: allowed if any
address in it is explicitly allowed, else blocked if any is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import read_table, stored
from cohortlens.llm.components import connected_components


class Rule(NamedTuple):
    """Fits a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    return F.coalesce(F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)), F.lit(""))


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """Key of a page's address: no scheme or fragment, host in lower case."""
    return F.concat(url_host(url), F.regexp_extract(_rest(url), r"(?s)^[^/?#]*([^#]*)", 1))


def alias_links(pages: DataFrame) -> DataFrame:
    """Redirects and canonical addresses that ``pages`` (``url``, ``html``)
    declare: ``url`` and the absolute ``target``."""
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    tag = F.col("tag")
    canonical = F.when(tag.rlike(r"(?is)^<link\b.*\brel\s*=\s*[\"']?canonical\b"),
                       F.regexp_extract(tag, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    redirect = F.when(tag.rlike(r"(?is)^<meta\b.*\bhttp-equiv\s*=\s*[\"']?refresh\b"),
                      F.regexp_extract(tag, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    raw = F.replace(F.coalesce(canonical, redirect), F.lit("&amp;"), F.lit("&"))
    to, scheme = F.col("raw"), F.regexp_extract("url", r"^[^:]*:", 0)
    site = F.concat(scheme, F.lit("//"), url_host(F.col("url")))
    target = (F.when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), to)
              .when(F.startswith(to, F.lit("//")), F.concat(scheme, to))
              .when(F.startswith(to, F.lit("/")), F.concat(site, to))
              .otherwise(F.concat(site, F.regexp_extract(url_path(F.col("url")), r"(?s)^.*/", 0), to)))
    return (pages.where(F.contains("url", F.lit("://"))).select("url", F.explode(tags).alias("tag"))
            .select("url", raw.alias("raw")).where("raw <> ''").select("url", target.alias("target")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``.  A null url, or one without ``://``, has an empty host and
    path and is allowed.  Repeated rows are judged alike.
    """
    links = stored(alias_links(pages).select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"),
                                             F.col("url"), F.col("target")), "aliases")
    groups = connected_components(links.select("a", "b"))
    known = links.select("url").unionByName(links.select(F.col("target").alias("url"))).distinct()
    explicit = (known.select(address(F.col("url")).alias("node"),
                             fitting_rule(url_host(F.col("url")), url_path(F.col("url")), rules).alias("fit"))
                .where("fit is not null").join(groups, "node").groupBy("component")
                .agg(F.min("fit.verdict").alias("inherited")))  # allow comes before block
    inherited = groups.join(explicit, "component").select(F.col("node").alias("address"), "inherited")
    url = F.col("url")
    judged = (pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("address"))
              .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    return judged.join(inherited, "address", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "inherited", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page with its verdict."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
