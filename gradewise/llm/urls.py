"""Judging web pages by host and path rules that also hold for redirected addresses.

A blocked page is often reachable under other addresses: a mobile or ``www`` host, a page that
forwards to it, a copy that names it as its canonical address. These links form a graph; a page
without a rule of its own takes the decision of its connected component. Everything is a column
expression or a join.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.components import components


class Rule(NamedTuple):
    """``verdict`` is ``allow`` or ``block``; it holds for ``host`` and its subdomains where the
    path starts with ``path``."""
    verdict: str
    host: str
    path: str


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
_CANONICAL = (r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)"
              r"[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)")
_REFRESH = (r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)"
            r"[^>]*\bcontent\s*=\s*[\"']?\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?[\"']?([^\"'\s>]+)")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct<length, rule, verdict>``, or null.

    Hosts are looked up by their suffixes, so the work per page does not grow with the rules of
    other hosts. Of two equally long rules, ``block`` wins.
    """
    if not rules:
        return F.lit(None).cast("struct<length: int, rule: string, verdict: string>")
    by_host: dict[str, list[Column]] = {}
    for r in rules:
        by_host.setdefault(r.host, []).append(F.struct(
            F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
            F.lit(r.verdict).alias("verdict"), F.lit(r.path).alias("path")))
    table = F.create_map(*[x for h, own in by_host.items() for x in (F.lit(h), F.array(*own))])
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.flatten(F.filter(F.transform(suffixes, lambda s: table[s]),
                                          lambda x: x.isNotNull())),
                       lambda r: path.startswith(r["path"]))
    return F.array_max(F.transform(fitting, lambda r: F.struct(r["length"], r["verdict"],
                                                               r["rule"])))


def address_of(url: Column) -> Column:
    """The address without scheme and fragment: the same page over http and https. An empty path
    is the same as ``/``."""
    path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    return F.when(url.contains("://"), F.concat(host_of(url), path,
                                                F.regexp_extract(url, _PARTS, 3)))


def _in_folder(url: Column, link: Column) -> Column:
    """The path and query that ``link`` names from the folder of the page ``url``."""
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"(?s)^/(.*/)?", 1))
    path = F.concat(folder, F.regexp_extract(link, r"(?s)^[^?#]*", 0))
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    walked = F.aggregate(
        F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(
            F.size(done) - 1, F.lit(0)))).when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))))
    return F.concat(F.lit("/"), F.array_join(walked, "/"),
                    F.regexp_extract(link, r"(?s)[?#].*$", 0))


def _target(url: Column, link: Column) -> Column:
    """The address a link in the HTML of the page ``url`` leads to; null if it is empty or has a
    scheme without a host, such as ``mailto:``."""
    link = F.regexp_replace(link, r"&(?:amp|#38|#[xX]26);", "&")
    site = F.concat(F.lit("http://"), host_of(url))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), address_of(link))
            .when(link.startswith("//"), address_of(F.concat(F.lit("http:"), link)))
            .when(link.startswith("/"), address_of(F.concat(site, link)))
            .when(link.rlike(r"^[?#]"), address_of(F.concat(site, path_of(url), link)))
            .when((link != "") & ~link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"),
                  address_of(F.concat(site, _in_folder(url, link)))))


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs of addresses ``a``, ``b`` that show one page: canonical links, forwarding pages, and
    mobile or ``www`` hosts with their main host."""
    url, html, address = F.col("url"), F.col("html"), address_of(F.col("url"))
    main = F.regexp_replace(address, r"^(?:www|m)\.(?=[^/?]*\.)", "")
    linked = pages.select(address.alias("a"), F.explode(F.array(
        main,
        F.when(html.rlike("(?i)canonical"), _target(url, F.regexp_extract(html, _CANONICAL, 1))),
        F.when(html.rlike("(?i)refresh"), _target(url, F.regexp_extract(html, _REFRESH, 1))),
    )).alias("b"))
    return linked.where("a != b").distinct()


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest fitting rule decides. For a page without one, the rules that fit the addresses of
    its component do, where any allow beats every block. A page without aliases is judged by its
    own address in the same way, in which an empty path counts as ``/``. Pages with a null or
    unusable address are allowed.
    Repeated rows are judged alike.
    """
    own = best_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        address_of(F.col("url")).alias("address")).withColumn("own", own)
    groups = components(alias_links(pages), "a", "b")
    at = F.concat(F.lit("http://"), F.col("node"))
    ruled = groups.withColumns({"host": host_of(at), "path": path_of(at)}).withColumn("own", own)
    decided = (ruled.groupBy("component")
               .agg(F.min("own.verdict").alias("group_verdict"))  # 'allow' comes before 'block'
               .where("group_verdict is not null"))
    known = groups.join(decided, "component").select(F.col("node").alias("address"),
                                                     "group_verdict")
    alone = best_rule(F.col("host"), F.when(F.col("path") == "", "/").otherwise(F.col("path")),
                      rules)
    return judged.join(known, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "group_verdict", alone["verdict"], F.lit("allow"))
        .alias("verdict"))
