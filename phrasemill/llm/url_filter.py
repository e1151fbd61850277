"""Classify URLs by host and path rules, falling back to a weighted vocabulary when no rule matches.

A single Aho-Corasick pass over the lowercased, percent-decoded URL finds all terms. A match counts only if it meets
the term's word boundary requirement, so ``sussex`` and ``betterment`` are not flagged. Each distinct term adds its
weight once, and a total of at least 1 blocks the URL: one strict term, or several soft ones.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial
from math import fsum
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
)

from phrasemill.llm.frames import with_struct_fields
from phrasemill.llm.tasks import make_arrow_udf

ALLOW, BLOCK = "allow", "block"
BLOCKING_WEIGHT = 1.0

# Capped because the rules and terms are serialized with every task.
MAX_ENTRIES = 1_000_000


class Boundary(Enum):
    """Which ends of a term must not be adjacent to a letter."""

    NONE = "none"
    START = "start"
    BOTH = "both"


@dataclass(frozen=True)
class Term:
    """A weighted vocabulary term. It is strict if its weight alone blocks a URL, and soft otherwise."""

    text: str
    weight: float
    boundary: Boundary = Boundary.BOTH


@dataclass(frozen=True)
class Rule:
    """A rule that matches URLs on ``host`` (lowercase) or any subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _make_terms(keywords: str, weight: float, boundary: Boundary) -> list[Term]:
    return [Term(keyword, weight, boundary) for keyword in keywords.split()]


# Keywords typical of URLs for adult, gambling, pharmacy spam, piracy and ad-tracking sites.
VOCABULARY = (
    *_make_terms("porn hentai camgirl viagra", 1.0, Boundary.NONE),
    *_make_terms("warez keygen cialis", 1.0, Boundary.START),
    *_make_terms("xxx nsfw", 1.0, Boundary.BOTH),
    *_make_terms(
        "casino poker jackpot roulette escort erotic torrent payday",
        0.5,
        Boundary.START,
    ),
    *_make_terms(
        "sex sexy nude nudes adult bet betting slots pills crack replica ads tracker",
        0.5,
        Boundary.BOTH,
    ),
    *_make_terms("cheap bonus", 0.5, Boundary.BOTH),
    *_make_terms("free hot win buy click track", 0.25, Boundary.BOTH),
)

_VERDICT_TYPE = pa.struct(
    {
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "weight": pa.float64(),
        "terms": pa.string(),
    }
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Sequence[Term] = VOCABULARY,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matched ``rule``, ``verdict`` and vocabulary matches.

    The longest matching rule takes precedence, with ties going to block rules. If none matches, ``rule`` is null and
    the vocabulary decides. ``strict_hits`` and ``soft_hits`` count the distinct matched ``terms``, and ``weight`` is
    their total weight.

    A URL that is null or has no ``://`` gets an empty host and path; null and empty URLs are allowed. URLs are never
    truncated and rows are classified independently, so duplicate rows get identical results and empty input gives
    empty output. Other columns pass through, except that any with the name of an output column is overwritten.
    """
    if len(rules) + len(vocabulary) > MAX_ENTRIES:
        raise ValueError(f"at most {MAX_ENTRIES} rules and terms are supported")
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    classify_udf = make_arrow_udf(
        pages.sparkSession,
        partial(_build_url_classifier, rules, vocabulary),
        "rule string, verdict string, strict_hits int, soft_hits int, weight double, terms string",
    )
    url = make_valid_utf8(coalesce(col(url_column).cast("string"), lit("")))
    host, path = parse_host_and_path(url)
    classification = classify_udf(url, host, path)
    return with_struct_fields(
        pages, classification.withField("host", host).withField("path", path)
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path that follow the first ``://``.

    The host ends at ``/``, ``?`` or ``#`` and has its ASCII letters lowercased. The path ends at ``?`` or ``#``.
    """
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _build_url_classifier(
    rules: Sequence[Rule], vocabulary: Sequence[Term]
) -> Callable[..., pa.Array]:
    rules_by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_host.setdefault(rule.host, []).append(rule)
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)
    automaton = ahocorasick.Automaton()
    for term in vocabulary:
        automaton.add_word(term.text.lower(), term)
    automaton.make_automaton()

    def classify_url(url: str, host: str, path: str) -> tuple:
        labels = host.split(".")
        domains = (
            ".".join(labels[-count:])
            for count in range(1, min(max_labels, len(labels)) + 1)
        )
        matching_rules = (
            rule
            for domain in domains
            for rule in rules_by_host.get(domain, ())
            if path.startswith(rule.path)
        )
        rule = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK),
            default=None,
        )
        terms = (
            _match_terms(unquote(url).lower(), automaton) if len(automaton) else set()
        )
        weight = fsum(term.weight for term in terms)
        strict_hits = sum(term.weight >= BLOCKING_WEIGHT for term in terms)
        verdict = (
            rule.verdict if rule else BLOCK if weight >= BLOCKING_WEIGHT else ALLOW
        )
        joined_terms = " ".join(sorted(term.text for term in terms))
        return (
            rule and rule.host + rule.path,
            verdict,
            strict_hits,
            len(terms) - strict_hits,
            weight,
            joined_terms,
        )

    return lambda *columns: pa.array(
        list(map(classify_url, *(column.to_pylist() for column in columns))),
        _VERDICT_TYPE,
    )


def _match_terms(url: str, automaton: ahocorasick.Automaton) -> set[Term]:
    matched_terms = set()
    for last_idx, term in automaton.iter(url):
        first_idx = last_idx + 1 - len(term.text.lower())
        is_valid_start = (
            term.boundary is Boundary.NONE
            or first_idx == 0
            or not url[first_idx - 1].isalpha()
        )
        is_valid_end = (
            term.boundary is not Boundary.BOTH
            or not url[last_idx + 1 : last_idx + 2].isalpha()
        )
        if is_valid_start and is_valid_end:
            matched_terms.add(term)
    return matched_terms
