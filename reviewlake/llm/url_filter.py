"""URL filters whose decisions also reach a page's other addresses.

Pages that redirect to each other or name the same canonical address are one page under several
addresses. Components of these links carry the decisions of host and path rules to addresses that
no rule fits.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.common import stored
from reviewlake.llm.components import connected_components
from reviewlake.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Decides on a host with its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
#: Comments, and the tags that can hold links between addresses, up to their end outside quotes.
COMMENT = r"(?s)<!--.*?(?:-->|\z)"
TAG = r"""(?i)<(?:base|link|meta)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
#: A value in double or single quotes, or without any.
VALUE = r"""\s*(?:"([^"]*)"?|'([^']*)'?|([^"'\s>][^\s>]*))"""
#: Where a page's redirect names its target, which may hold spaces if it has no quotes.
REFRESH = r"""(?is)\burl\s*=\s*(?:"([^"]*)|'([^']*)|([^"'].*))"""
#: Characters that are written as references within links; the ampersand comes last.
REFERENCES = {"quot|#34|#x22": '"', "apos|#39|#x27": "'", "lt|#60|#x3c": "<", "gt|#62|#x3e": ">",
              "amp|#38|#x26": "&"}
SITE, SCHEME = r"^([^:/?#]+://[^/?#]*)", "^[A-Za-z][A-Za-z0-9+.-]*:"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path; both empty without a '://'."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase,
                       string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _decided(rules: Sequence[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; nulls where none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = rule.fits(host, path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def canonical_address(url: Column) -> Column:
    """The address without scheme, leading 'www.', fragment and last slashes of its path."""
    host, path = url_parts(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*(\?[^#]*)", 1)
    return F.concat(F.lit("://"), F.regexp_replace(host, r"^www\.", ""),
                    F.regexp_replace(path, "/+$", ""), query)


def _without_dots(address: Column) -> Column:
    """The address with the '.' and '..' segments of its path carried out."""
    path = F.regexp_replace(url_parts(address)[1], r"(/\.\.?)$", "$1/")
    kept = F.aggregate(
        F.split(F.substring(path, 2, F.length(path)), "/"), F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    return F.when(path.rlike(r"/\.\.?/"), F.concat(
        F.regexp_extract(address, SITE, 1), F.lit("/"), F.array_join(kept, "/"),
        F.regexp_extract(address, r"^[^?#]*(.*)", 1))).otherwise(address)


def resolved(target: Column, base: Column) -> Column:
    """The address that a link's target names, seen from the address `base`.

    Empty if the target is, or has a scheme without '://' (such as 'mailto:'), or is relative to a
    base without '://'.
    """
    def joined(link: Column) -> Column:
        target, base = link["target"], link["base"]
        site = F.regexp_extract(base, SITE, 1)
        folder = F.regexp_extract(base, SITE + "([^?#]*/)", 2)
        return (
            F.when(target.rlike(SCHEME + "//"), target)
            .when((target == "") | (site == "") | target.rlike(SCHEME), "")
            .when(target.startswith("//"), F.concat(F.regexp_extract(site, "^([^:]+:)", 1), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(F.regexp_extract(base, "^([^?#]*)", 1), target))
            .when(target.startswith("#"), F.concat(F.regexp_extract(base, "^([^#]*)", 1), target))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))

    # A transformed array of one element computes each step once, however often the next one uses it.
    link = F.array(F.struct(target.alias("target"), base.alias("base")))
    return F.transform(F.transform(link, joined), _without_dots)[0]


def _value(text: Column, pattern: str) -> Column:
    """The first match's only group of three that isn't empty, references resolved and spaces trimmed."""
    found = F.concat(*[F.regexp_extract(text, pattern, k) for k in (1, 2, 3)])
    for names, character in REFERENCES.items():
        found = F.regexp_replace(found, f"(?i)&(?:{names});", character)
    return F.btrim(found, F.lit(string.whitespace))


def _attribute(tag: Column, name: str) -> Column:
    return _value(tag, rf"""(?i)[\s"'/]{name}\s*={VALUE}""")


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Equivalent addresses (source, target): of each of the page's redirects and canonical links,
    and of each address and its canonical spelling. Relative links are resolved as browsers do;
    comments don't count."""
    tags = F.regexp_extract_all(F.regexp_replace(F.coalesce(F.col(html), F.lit("")), COMMENT, " "),
                                F.lit(TAG), F.lit(0))
    source = F.coalesce(F.col(url), F.lit(""))
    tagged = pages.select(source.alias("source"), tags.alias("tags")).where(F.size("tags") > 0)

    def named_by(kind: str, fits: Callable[[Column], Column], target: Callable[[Column], Column]) -> Column:
        own = F.filter("tags", lambda tag: F.lower(F.left(tag, F.lit(5))).eqNullSafe("<" + kind) & fits(tag))
        return F.filter(F.transform(own, target), lambda x: x != "")

    bases = named_by("base", lambda tag: F.lit(True), lambda tag: _attribute(tag, "href"))
    canonical = named_by("link", lambda tag: F.lower(_attribute(tag, "rel")).rlike(r"(^|\s)canonical(\s|$)"),
                         lambda tag: _attribute(tag, "href"))
    redirects = named_by("meta", lambda tag: F.lower(_attribute(tag, "http-equiv")) == "refresh",
                         lambda tag: _value(_attribute(tag, "content"), REFRESH))
    found = tagged.select("source", F.coalesce(F.get(bases, F.lit(0)), F.lit("")).alias("base"),
                          F.explode(F.concat(canonical, redirects)).alias("target"))
    base = resolved(F.col("base"), F.col("source"))
    named = found.select("source", "target", F.when(base == "", F.col("source")).otherwise(base).alias("base")
                         ).select("source", resolved(F.col("target"), F.col("base")).alias("target")).where(
        "target != ''")
    return named.unionByName(pages.select(F.col(url).alias("source"),
                                          canonical_address(F.col(url)).alias("target"))
                             ).unionByName(named.select(
                                 F.col("target").alias("source"),
                                 canonical_address(F.col("target")).alias("target")))


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id",
                url: str = "url", html: str = "html") -> DataFrame:
    """Allow or block every page.

    The longest rule that fits an address decides. Otherwise, if an address of the same page is
    allowed by a rule, so is this one; if one is blocked, so is this one; and all others are
    allowed. Returns per row: id, host, path, rule (null if none fits) and verdict. A null url, or
    one without '://', has an empty host and path and is allowed.
    """
    links = page_links(pages, url, html).where(F.instr("source", "://") > 0)
    links = stored(links.where("source != target"), "links")
    edges = links.select(F.xxhash64("source").alias("a"), F.xxhash64("target").alias("b"))
    labels = connected_components(edges)
    addresses = links.select(F.explode(F.array("source", "target")).alias("address"))
    _, verdict = _decided(rules, *url_parts(F.col("address")))
    ruled = addresses.select(F.xxhash64("address").alias("node"), verdict.alias("verdict")).where(
        "verdict is not null").distinct()
    spread = stored(labels.join(stored(ruled, "ruled"), "node").groupBy("component").agg(
        F.min("verdict").alias("inherited")), "ruled")
    inherited = stored(labels.join(spread, "component").select("node", "inherited"), "inherited")

    host, path = url_parts(F.col("url"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url")).select(
        "id", host.alias("host"), path.alias("path"), F.xxhash64("url").alias("node"))
    rule, verdict = _decided(rules, F.col("host"), F.col("path"))
    return rows.join(inherited, "node", "left").select(
        "id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, "inherited", F.lit("allow")).alias("verdict"))


def filtered_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page: (page_id, host, path, rule, verdict)."""
    return filter_urls(read_table(spark, tables_dir, "pages")).withColumnRenamed("id", "page_id")
