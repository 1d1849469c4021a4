"""Credentials in texts, found through a trigram index.

A rule's pattern can match only where certain three-letter strings occur; which ones
is worked out from the pattern.  Each batch of texts gets an inverted index of those
trigrams, from trigram to the texts that hold it.  A rule's candidates come from
intersecting and joining these postings, and only they are matched.  A pattern that
needs no trigram is matched against every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from re import _constants as codes
from re import _parser as parser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelens.llm.word_hashes import slices

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a pattern, and how long a match (or its ``group``) must be to count."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    @cached_property
    def trigrams(self) -> list[list[frozenset[str]]]:
        """Conditions on a text, lower-cased: of each, at least one set of trigrams is there in full."""
        return required_trigrams(self.pattern)


# Values assigned to a name that says secret, access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
        any_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Secrets that are known by their own form.  A private key reaches to its END mark or, if that
# is missing, over its long lines and one shorter line after them.
_LINE_END = r"(?:\s|\\[nr])+"
_KEY_NAME = r"(?:[A-Z]+ )*PRIVATE KEY-----"
FORM_RULES = (
    SecretRule(
        "private_key",
        rf"-----BEGIN {_KEY_NAME}(?:(?:(?!-----)[\s\S])*-----END {_KEY_NAME}"
        rf"|(?:(?:{_LINE_END}[A-Za-z0-9+/=]{{32,}})+(?:{_LINE_END}[A-Za-z0-9+/]+=*(?=\s*(?:[\r\n]|\Z)))?)?)",
    ),
    SecretRule("git_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{1,256}@"),
)
ALL_RULES = BASE_RULES + FORM_RULES


def required_trigrams(pattern: str) -> list[list[frozenset[str]]]:
    """What any match of ``pattern`` contains, as a list of conditions that all hold.

    Each condition lists sets of lower-case trigrams, one of which is there in full.
    """
    conditions: list[list[frozenset[str]]] = []

    def close(runs: set[str]) -> set[str]:
        sets = [frozenset(run[i : i + 3].lower() for i in range(len(run) - 2)) for run in sorted(runs)]
        if all(sets):
            conditions.append(sets)
        return {""}

    def walk(items, runs: set[str]) -> set[str]:
        """``runs``: the fixed strings that the text before may end in."""
        for code, value in items:
            if code is codes.LITERAL:
                runs = {run + chr(value) for run in runs}
            elif code is codes.SUBPATTERN:
                runs = walk(value[3], runs)
            elif code is codes.BRANCH:
                options = [fixed_strings(option) for option in value[1]]
                runs = {r + s for r in runs for o in options for s in o} if all(options) else close(runs)
            elif code in (codes.MAX_REPEAT, codes.MIN_REPEAT) and value[:2] == (0, 1) and fixed_strings(value[2]):
                runs = runs | {run + option for run in runs for option in fixed_strings(value[2])}
            else:
                runs = close(runs)
        return runs

    close(walk(parser.parse(pattern), {""}))
    return conditions


def fixed_strings(items) -> set[str]:
    """The strings that a part of a pattern stands for; none if they are not a short list."""
    found = {""}
    for code, value in items:
        if code is codes.LITERAL:
            found = {s + chr(value) for s in found}
        elif code in (codes.MAX_REPEAT, codes.MIN_REPEAT) and value[:2] == (0, 1) and fixed_strings(value[2]):
            found = found | {s + option for s in found for option in fixed_strings(value[2])}
        else:
            return set()
    return found


def _postings(texts: list[str], rules: tuple[SecretRule, ...]) -> dict[str, set[int]]:
    wanted = sorted({t for rule in rules for condition in rule.trigrams for needed in condition for t in needed})
    lowered = [text.lower() for text in texts]
    return {trigram: {i for i, text in enumerate(lowered) if trigram in text} for trigram in wanted}


def _candidates(rule: SecretRule, postings: dict[str, set[int]], n: int) -> set[int] | range:
    found = None
    for condition in rule.trigrams:
        either = set().union(*(set.intersection(*(postings[t] for t in needed)) for needed in condition))
        found = either if found is None else found & either
    return range(n) if found is None else found


def scan(texts: list[str], rules: tuple[SecretRule, ...] = ALL_RULES) -> list[list[tuple[str, int, int]]]:
    """Per text its ``(kind, start, end)`` spans in characters, by start and then in the order of the rules.

    Matches of one rule do not overlap; those too short are left out.
    """
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    postings = _postings(texts, rules)
    for order, rule in enumerate(rules):
        for i in _candidates(rule, postings, len(texts)):
            for match in rule.regex.finditer(texts[i]):
                if len(match[rule.group]) >= rule.least:
                    spans[i].append((match.start(), order, match.end()))
    return [[(rules[order].kind, start, end) for start, order, end in sorted(found)] for found in spans]


def _by_slice(texts: pa.Array):
    for start, end in slices(texts, 4 << 20):
        yield [text or "" for text in texts[start:end].to_pylist()]


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = ALL_RULES) -> Column:
    """The spans of secrets in each whole text; none for a null or empty one."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        rows = [
            [{"kind": k, "start": a, "end": b} for k, a, b in found] for part in _by_slice(texts) for found in scan(part, rules)
        ]
        return pa.array(rows, pa.list_(kind))

    return find(text)


def redacted(text: Column, rules: tuple[SecretRule, ...] = ALL_RULES, mark: str = "[SECRET]") -> Column:
    """The text with each stretch of overlapping secrets replaced by ``mark``; null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        clean = []
        for part in _by_slice(texts):
            for whole, found in zip(part, scan(part, rules), strict=True):
                pieces, upto = [], 0
                for _, start, end in found:
                    if start >= upto:
                        pieces += [whole[upto:start], mark]
                    upto = max(upto, end)
                clean.append("".join([*pieces, whole[upto:]]))
        return pa.array(clean, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return redact(text)
