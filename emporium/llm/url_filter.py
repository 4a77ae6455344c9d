"""Block and allow rules for web addresses, carried over to their aliases.

A page often has several addresses: one redirects to another, or names it as
its canonical address. These links join addresses into groups (connected
components). A rule that blocks one address of a group blocks the others too,
except those that a rule of their own allows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import map_batches, staged
from emporium.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What can stand in a page's head: comments and scripts, which are skipped, the tags that matter, and its end.
HEAD = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|title)\b.*?(?:</(?P=raw)\b|\Z)"
                  r"|<(?P<tag>link|meta|base)\b(?P<attributes>[^<>]*)>|(?P<end></head\b|<body\b)", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]++)\s*+(?:=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?")
REFRESH = re.compile(r"\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?[\"']?([^\"']+)", re.I)


@dataclass(frozen=True)
class Rule:
    """Covers ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The address's host, A-Z in lower case, and its path; both are empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def address(url: Column) -> Column:
    """What tells one address from another: host, path and query; null without a host."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.when(host != "", F.concat(host, path, query))


def fitting_rule(host: Column, path: Column, rules: list[Rule], value: str) -> Column:
    """``value`` ("text" or "verdict") of the longest rule that fits, else null.

    Of equally long rules the one with the longer host counts, then an allow rule.
    """
    order = sorted(rules, key=lambda r: (-len(r.text), -len(r.host), r.verdict != "allow"))
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
                   F.lit(getattr(r, value))) for r in order]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def linked_addresses(url: str | None, html: str | None) -> list[str]:
    """Where the page's head says that it really lives: its canonical link and an immediate redirect."""
    found, base = [], url or ""
    for token in HEAD.finditer(html or ""):
        if token["end"]:
            break
        if not token["tag"]:
            continue
        values = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "").strip() for m in ATTRIBUTE.finditer(token["attributes"])}
        target = ""
        if token["tag"].lower() == "link" and "canonical" in values.get("rel", "").lower().split():
            target = values.get("href", "")
        elif token["tag"].lower() == "meta" and values.get("http-equiv", "").lower() == "refresh":
            refresh = REFRESH.match(values.get("content", ""))
            target = refresh[1].strip() if refresh else ""
        try:
            if token["tag"].lower() == "base" and values.get("href"):
                base = urljoin(base, values["href"])
            elif target:
                found.append(urljoin(base, target))
        except ValueError:  # an address that can't be read, such as an unclosed "http://["
            continue
    return found


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url, target`` for every canonical link and redirect in the pages."""
    def per_batch(urls, pages_html):
        links = [(url, target) for url, html in zip(urls, pages_html) for target in linked_addresses(url, html)]
        return {"url": [url for url, _ in links], "target": [target for _, target in links]}

    return map_batches(pages.select(F.col(url_col), F.col(html_col)), per_batch, "url string,target string")


def blocked_aliases(links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``address`` of every linked address whose group holds a blocked one; ``links`` has ``url, target``."""
    edges = links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    groups = connected_components(edges, "a", "b")  # without the first address of each group
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    verdict = fitting_rule(*host_and_path(F.concat(F.lit("://"), F.col("node"))), rules, "verdict")
    blocked = groups.filter(verdict == "block").select("component").distinct()
    return groups.join(blocked, "component", "left_semi").select(F.col("node").alias("address"))


def judge_pages(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Say for every page whether its address is allowed.

    Returns ``page_id, host, path, rule, verdict``, one row per input row (null
    and repeated ids and addresses included). The longest rule that fits
    decides; ``rule`` is its text. Without one, the page is blocked if one of
    its aliases is blocked by a rule, else allowed. Aliases come from canonical
    links and redirects in ``html`` and from ``redirects`` (``url, target``),
    such as a crawler's log. They may lead over addresses that have no page here.

    Defined cases: a null address, or one without ``://``, fits no rule and has
    no alias; null or broken html gives no links; an alias that a rule allows
    stays allowed and passes nothing on. Addresses differ by host, path and
    query, not by scheme or fragment. ``rules`` become part of the query plan, so
    they should number hundreds, not millions. Other columns are not read.
    """
    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    aliases = blocked_aliases(staged(links, "page-links"), rules)
    host, path = host_and_path(F.col("url"))
    judged = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
              .select("page_id", host.alias("host"), path.alias("path"), address(F.col("url")).alias("address")))
    by_alias = F.when(F.col("alias").isNotNull(), "block").otherwise("allow")
    return (judged.join(aliases.withColumnRenamed("address", "alias"), F.col("address") == F.col("alias"), "left")
            .select("page_id", "host", "path",
                    fitting_rule(F.col("host"), F.col("path"), rules, "text").alias("rule"),
                    F.coalesce(fitting_rule(F.col("host"), F.col("path"), rules, "verdict"), by_alias).alias("verdict")))
