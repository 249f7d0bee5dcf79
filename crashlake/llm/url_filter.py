"""Classify pages using a small set of host and path rules and a URL blocklist of any size.

The blocklist is indexed by a blocked Bloom filter (Putze et al., 2007): a URL sets one bit in each of the eight words
of one block. The filter has a bounded size and is broadcast, so most pages are ruled out map-side. Only candidate
matches are shuffled into an exact hash join with the blocklist, which removes the false positives.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Caps the filter at 64 MB. An oversized blocklist sends more pages to the exact join but gives the same verdicts.
MAX_BLOCKS = 1 << 20
_WORDS_PER_BLOCK = 8
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|fbclid|gclid|ref)(=|$)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)\??([^#]*)", group
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user info, default port, ``www.`` or ``m.``, repeated and trailing slashes, index file name,
    tracking parameters and fragment, and sorts the remaining query parameters.
    """
    url = F.trim(url)
    host = F.regexp_replace(
        extract_host(url), r"^(.*@)?((www|m)\.)?|\.?(:80|:443)?$", ""
    )
    path = F.regexp_replace(
        F.regexp_replace(extract_path(url), "/+", "/"), r"/(index\.html?)?$", ""
    )
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


class Blocklist:
    """The distinct canonical URLs from the ``url`` column of ``listed``, and a Bloom filter over them."""

    def __init__(
        self, listed: DataFrame, bits_per_url: float = 12, max_blocks: int = MAX_BLOCKS
    ):
        urls = listed.select(
            canonicalize_url(F.col("url").cast("string")).alias("canonical_url")
        )
        self.urls = materialize(urls.dropna().distinct(), "blocklist")
        target_blocks = math.ceil(
            self.urls.count() * bits_per_url / (64 * _WORDS_PER_BLOCK)
        )
        self._block = F.pmod(
            F.xxhash64("canonical_url"), F.lit(min(max(target_blocks, 1), max_blocks))
        )
        bit_hash = F.xxhash64("canonical_url", F.lit("bits"))
        one = F.lit(1).cast("long")
        positions = (
            F.shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
            for word in range(_WORDS_PER_BLOCK)
        )
        self._bits = {
            f"word_{word}": F.call_function("shiftleft", one, pos)
            for word, pos in enumerate(positions)
        }
        word_aggs = (F.bit_or(mask).alias(word) for word, mask in self._bits.items())
        self._blocks = self.urls.groupBy(self._block.alias("block")).agg(*word_aggs)

    def screen(self, df: DataFrame) -> DataFrame:
        """Add the Bloom filter result ``possible``: true for every listed ``canonical_url`` and rare false positives."""
        joined_df = df.withColumn("block", self._block).join(
            F.broadcast(self._blocks), "block", "left"
        )
        all_bits_set = reduce(
            and_,
            (F.col(word).bitwiseAND(mask) != 0 for word, mask in self._bits.items()),
        )
        is_candidate = F.col("canonical_url").isNotNull() & all_bits_set.eqNullSafe(
            True
        )
        return joined_df.select(*df.columns, is_candidate.alias("possible"))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``listed``, an exact blocklist membership flag."""
        screened_df = materialize(self.screen(df), "screened-urls")
        urls = self.urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
        candidates = (
            screened_df.filter("possible")
            .join(urls, "canonical_url", "left")
            .fillna({"listed": False})
        )
        non_candidates = screened_df.filter(~F.col("possible")).withColumn(
            "listed", F.lit(False)
        )
        return non_candidates.unionByName(candidates).drop("possible")


def classify_urls(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, listed`` for every row.

    The longest matching rule applies, with ties going to the first given. If no rule matches, a page is blocked if it
    is on the blocklist. A null URL or one without ``://`` has an empty host and path and is allowed. URLs are compared
    without truncation. Duplicate rows and null ids are kept.
    """
    url = F.col("url").cast("string")
    parsed_df = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonicalize_url(url).alias("canonical_url"),
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_first_match(field: str, default: Column) -> Column:
        cases = (
            F.when(rule.fits(F.col("host"), F.col("path")), getattr(rule, field))
            for rule in sorted_rules
        )
        return F.coalesce(*cases, default)

    rule = get_first_match("name", F.lit(None).cast("string"))
    verdict = get_first_match(
        "verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    )
    flagged_df = blocklist.mark(parsed_df)
    return flagged_df.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        verdict.alias("verdict"),
        "listed",
    )
