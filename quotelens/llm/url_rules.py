"""Block and allow decisions for page addresses, shared among aliases of a page.

A rule names a host and the beginning of a path.  Pages that no rule fits take the
decision of their aliases: addresses joined by redirects and canonical links, however
many steps apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.operators.components import connected_components
from quotelens.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that only say where a visitor came from.
_TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*&?"
_CANONICAL = r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>"
_REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*>"
_TARGET = r"(?i)(?:\bhref=|\burl=)[\"']?([^\"'\s>]+)"


@dataclass(frozen=True)
class Rule:
    """``block`` or ``allow`` for a host with its subdomains, below a path."""

    action: str
    host: str
    path: str


def host(url: Column) -> Column:
    """What is between ``://`` and the path, with A-Z as a-z; empty if there is no ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path(url: Column) -> Column:
    """From the end of the host up to a query or fragment; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def page_name(url: Column) -> Column:
    """One name for the addresses that servers treat as one page.

    Leaves out the scheme, ``www.``, the fragment, tracking parameters and a slash
    at the end of the path.  Null without a host.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), r"[?&]$", "")
    name = F.concat(
        F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), r"/+$", ""), query
    )
    return F.when(host(url) != "", name)


_REFERENCES = {'"': "quot|#34|#x22", "'": "apos|#39|#x27", "<": "lt|#60|#x3c", ">": "gt|#62|#x3e", "&": "amp|#38|#x26"}


def absolute(url: Column, target: Column) -> Column:
    """The address that ``target`` means in a page at ``url``; an empty one stays empty."""
    page = F.regexp_extract(url, r"(?s)^[^?#]*", 0)
    root = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.when(path(url) == "", "/").otherwise(F.regexp_extract(path(url), r"(?s)^.*/", 0))
    full = (
        F.when((target == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(root, target))
        .when(target.rlike("^[?#]"), F.concat(page, target))
        .otherwise(F.concat(root, folder, target))
    )
    # Steps to the same folder or the one above; nothing is above the root.
    steps = F.aggregate(
        F.split(path(full), "/"),
        F.array().cast("array<string>"),
        lambda taken, step: F.when(step == ".", taken)
        .when(step == "..", F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1))))
        .otherwise(F.concat(taken, F.array(step))),
    )
    before, after = F.regexp_extract(full, r"(?s)^.*?://[^/?#]*", 0), F.regexp_extract(full, r"(?s)^[^?#]*(.*)", 1)
    return F.when(path(full).contains("/."), F.concat(before, F.array_join(steps, "/"), after)).otherwise(full)


def page_links(pages: DataFrame) -> DataFrame:
    """``(a, b)``: the canonical link and redirect that pages (``url``, ``html``) state in their HTML."""
    tags = F.concat(
        F.regexp_extract_all("html", F.lit(_CANONICAL), F.lit(0)), F.regexp_extract_all("html", F.lit(_REFRESH), F.lit(0))
    )
    targets = pages.select("url", F.explode(tags).alias("tag")).select(
        "url", F.regexp_extract("tag", _TARGET, 1).alias("target")
    )
    return targets.select("url", absolute(F.col("url"), _decoded(F.col("target"))).alias("target"))


def _decoded(text: Column) -> Column:
    """An attribute's text without HTML character references; the ampersand's own comes last."""
    for mark, references in _REFERENCES.items():
        text = F.regexp_replace(text, f"(?i)&(?:{references});", mark)
    return text


def _rule_for(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``action`` and ``rule``; null if none does."""
    choice = F.lit(None).cast("struct<action:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        own = (host == rule.host) | host.endswith("." + rule.host)
        fit = F.struct(F.lit(rule.action).alias("action"), F.lit(rule.host + rule.path).alias("rule"))
        choice = F.when(own & path.startswith(rule.path), fit).otherwise(choice)
    return choice


def judge_pages(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``: one row per row of ``pages``.

    The longest rule that fits a page decides.  Without one, a page is blocked if a
    rule blocks any of its aliases and none of them is allowed by a rule; all else
    is allowed.  ``links`` (``url``, ``target``) adds redirects known from elsewhere,
    such as a crawler's log, to those in the ``html`` column.  A null address, or
    one without ``://``, has no host, no rule and no aliases.  ``rules`` is a
    short list that becomes part of the plan.
    """
    stated = page_links(pages)
    if links is not None:
        stated = stated.unionByName(links.select("url", absolute(F.col("url"), F.col("target")).alias("target")))
    edges = stated.select(page_name(F.col("url")).alias("a"), page_name(F.col("target")).alias("b"))
    edges = materialize(edges.where("a != b").distinct())
    joined = connected_components(edges).withColumnRenamed("node", "name")

    url = F.col("url")
    judged = pages.select(
        "page_id", host(url).alias("host"), path(url).alias("path"), page_name(url).alias("name")
    ).withColumn("choice", _rule_for(rules, F.col("host"), F.col("path")))
    # Addresses that only links mention can carry a rule's decision too.
    mentioned = edges.select(F.explode(F.array("a", "b")).alias("name"))
    mentioned_host = F.regexp_extract("name", r"^[^/?]*", 0)
    mentioned_path = F.regexp_extract("name", r"^[^/?]*([^?]*)", 1)
    mentioned = mentioned.select("name", _rule_for(rules, mentioned_host, mentioned_path).alias("choice"))

    ruled = judged.select("name", "choice").unionByName(mentioned).where("name IS NOT NULL AND choice IS NOT NULL")
    decided = (
        ruled.groupBy("name")
        .agg(F.max(F.col("choice.action") == "allow").alias("allowed"))
        .join(joined, "name", "left")
        .groupBy(F.coalesce("component", "name").alias("alias"))
        .agg(F.max("allowed").alias("allowed"))
    )
    shared = F.when(F.col("allowed"), "allow").when(~F.col("allowed"), "block")
    return (
        judged.join(joined, "name", "left")
        .withColumn("alias", F.coalesce("component", "name"))
        .join(decided, "alias", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("choice.rule").alias("rule"),
            F.coalesce("choice.action", shared, F.lit("allow")).alias("verdict"),
        )
    )
