"""URL filtering by weighted keyword matching, with allowlist and blocklist overrides."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from math import fsum
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import add_computed_columns, to_python_strings
from tierline.llm.columns import text_or_empty

ALLOW, BLOCK = "allow", "block"

# A single match on these terms flags an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "sexcam",
    "casino",
    "casinos",
    "sportsbook",
    "viagra",
    "cialis",
    "warez",
    "keygen",
)
# Terms that also appear on legitimate sites, mapped to the weight each adds to a URL's score.
SOFT_TERMS = {
    "adult": 1.25,
    "sex": 1.25,
    "nude": 1.25,
    "escort": 1.25,
    "webcam": 1.0,
    "dating": 1.0,
    "bet": 1.25,
    "bets": 1.25,
    "betting": 1.25,
    "poker": 1.25,
    "slots": 1.25,
    "jackpot": 1.25,
    "pills": 1.25,
    "pharmacy": 1.0,
    "payday": 1.25,
    "loans": 1.0,
    "replica": 1.25,
    "torrent": 1.25,
    "crack": 1.25,
    "spam": 1.25,
    "ads": 1.25,
    "popup": 1.0,
    "free": 0.75,
    "cheap": 0.75,
    "win": 0.75,
    "bonus": 0.75,
    "hot": 0.75,
    "track": 0.75,
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HIT_COLUMNS = {
    "strict_hits": "int",
    "soft_hits": "int",
    "soft_score": "double",
    "terms": "array<string>",
    "vocabulary_verdict": "string",
}


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocks URLs with a strict term, or whose distinct soft terms score at least ``soft_limit``.

    A single soft term never blocks a URL. Matches directly preceded or followed by a letter are
    ignored, so ``sex`` does not match ``essex``. URLs are percent-decoded and case-folded first.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_limit: float = 2.0

    def assess(self, url: str) -> tuple[int, int, float, list[str], str]:
        """Return the distinct strict and soft hit counts, soft score, matched terms and verdict."""
        padded = f" {unquote(url).casefold()} "
        matches = self._matcher.iter(padded) if self._matcher else ()
        hits = {
            term: weight
            for end, (term, weight) in matches
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }
        soft_weights = [weight for weight in hits.values() if weight is not None]
        strict_hits = len(hits) - len(soft_weights)
        score = fsum(soft_weights)
        is_blocked = strict_hits or (len(soft_weights) > 1 and score >= self.soft_limit)
        return (
            strict_hits,
            len(soft_weights),
            score,
            sorted(hits),
            BLOCK if is_blocked else ALLOW,
        )

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton()
        for term, weight in [*self.soft.items(), *dict.fromkeys(self.strict).items()]:
            normalized = term.strip().casefold()
            matcher.add_word(normalized, (normalized, weight))
        matcher.make_automaton()
        return matcher


def classify_urls(
    pages_df: DataFrame,
    vocabulary: UrlVocabulary = UrlVocabulary(),
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Add vocabulary hits for the full ``url``, plus ``host``, ``path``, ``rule`` and ``verdict``.

    The host follows the first ``://`` and is lowercased; the path follows it up to a ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule sets the
    verdict, and block takes precedence on a tie. If no rule matches, the vocabulary's verdict
    applies, which allows null and empty URLs.

    Duplicate rows get identical results, and empty input gives empty output. Existing columns,
    including their nulls, are preserved unless an output column has the same name.
    """
    if not {rule.verdict for rule in rules} <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    broadcast_vocabulary = pages_df.sparkSession.sparkContext.broadcast(vocabulary)

    def assess_batch(urls: pa.Array) -> list[tuple]:
        return list(
            zip(*map(broadcast_vocabulary.value.assess, to_python_strings(urls)))
        )

    url = text_or_empty("url")
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    scored_df = add_computed_columns(pages_df, url, _HIT_COLUMNS, assess_batch).drop(
        "rule", "verdict"
    )
    best_match = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    return scored_df.withColumns({"host": host, "path": path}).withColumns(
        {
            "rule": best_match.rule,
            "verdict": F.coalesce(best_match.verdict, "vocabulary_verdict"),
        }
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def precedence(rule: Rule) -> tuple:
        return -len(rule.host + rule.path), -len(rule.host), rule.verdict != BLOCK

    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, domain, prefix in sorted(rules, key=precedence):
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            prefix
        )
        result = F.struct(
            F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, result)
    return best_match
