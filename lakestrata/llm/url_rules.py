"""URL rules that are looked up by their rarest token.

A rule is a pattern over host and path, such as ``||example.net/en/`` or ``^casino^``:

* ``||`` at the start stands for the start of the host or of one of its labels,
* ``^`` stands for a sign that is no letter or digit, or for either end,
* ``*`` stands for anything, and all else for itself.

A pattern's tokens are its runs of letters and digits that are complete in every URL that it
fits. Each rule is filed under the token that the fewest URLs carry. A URL's own tokens then
fetch the few rules whose regular expressions have to run.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import by_batch

TOKEN = re.compile("[A-Za-z0-9]+")
_URL = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")
_ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


class Rule(NamedTuple):
    pattern: str
    verdict: str
    site: str | None = None  # what a site rule is called; site rules come before the others


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains, and for paths that start as the site's does."""
    return Rule("||" + site, verdict, site)


#: Site rules of the corpus, then words of hosts and paths that sell or flood rather than inform.
SITES = (site_rule("block", "net/"), site_rule("allow", "example.net/en/"),
         site_rule("block", "example.com/de/"), site_rule("allow", "org/fr/"))
UNWANTED = tuple(Rule(f"^{word}^", "block") for word in (
    "adult", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn", "spam", "viagra", "xxx"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both are empty without ``://``."""
    found = _URL.match(url or "")
    return (found[1].translate(_ASCII_LOWER), found[2]) if found else ("", "")


def expression(pattern: str) -> re.Pattern:
    """The regular expression of a rule's pattern."""
    start, body = (r"\A(?:[^/]*\.)?", pattern[2:]) if pattern.startswith("||") else ("", pattern)
    signs = {"*": "(?s:.*)", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
    return re.compile(start + "".join(signs.get(c) or re.escape(c) for c in body))


def tokens(pattern: str) -> list[str]:
    """Tokens that every URL which fits the pattern carries in full."""
    anchored = pattern.startswith("||")
    body = pattern[2:] if anchored else "*" + pattern
    return [m[0] for m in TOKEN.finditer(body)
            if (m.start() > 0 or anchored) and body[m.start() - 1:m.start()] != "*" and body[m.end():m.end() + 1] not in ("*", "")]


class RuleIndex:
    """Rules filed by their rarest token; those without a token are tried on every URL."""

    def __init__(self, rules: Iterable[Rule], carried: dict[str, int]):
        self.filed: dict[str | None, list[tuple[Rule, re.Pattern]]] = {}
        for rule in rules:
            rarest = min(tokens(rule.pattern), key=lambda t: (carried.get(t, 0), t), default=None)
            self.filed.setdefault(rarest, []).append((rule, expression(rule.pattern)))

    def find(self, host: str, path: str) -> Rule | None:
        """The longest site rule that fits, or else the longest other rule."""
        place = host + path
        fits = [rule for token in {None, *TOKEN.findall(place)} for rule, fit in self.filed.get(token, ())
                if fit.search(place)]
        return max(fits, key=lambda r: (r.site is not None, len(r.pattern), r.pattern), default=None)


def carried_tokens(pages: DataFrame, rules: Iterable[Rule]) -> dict[str, int]:
    """How many URLs carry each token of the rules: one number for each token."""
    wanted = sorted({t for rule in rules for t in tokens(rule.pattern)})
    found = F.array_distinct(F.regexp_extract_all("url", F.lit("([A-Za-z0-9]+)"), 1))
    own = F.array_intersect(found, F.array(*map(F.lit, wanted)).cast("array<string>"))
    return {r["token"]: r["count"] for r in pages.select(F.explode(own).alias("token")).groupBy("token").count().collect()}


def judge(pages: DataFrame, rules: tuple[Rule, ...] = SITES + UNWANTED) -> DataFrame:
    """Verdict on every page (page_id, url): page_id, host, path, rule and verdict.

    ``rule`` names the site rule that decided, if one did. A URL that no rule fits is allowed,
    a null one or one without ``://`` too. The rules are held in memory, the pages are not.
    """
    index = pages.sparkSession.sparkContext.broadcast(RuleIndex(rules, carried_tokens(pages, rules)))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for url in batch.column(1):
            host, path = split_url(url.as_py())
            rule = index.value.find(host, path)
            rows.append((host, path, rule and rule.site, rule.verdict if rule else "allow"))
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in zip(*rows))],
                                          ["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return by_batch(pages.select("page_id", "url"), run,
                    f"page_id {kind}, host string, path string, rule string, verdict string")
