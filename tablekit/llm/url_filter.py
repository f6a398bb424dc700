"""URL filtering by blocklist and site rules, using only built-in Spark functions.

Blocklisted URLs are keyed by canonical form, and rules by host and path. A page's candidate keys
are its canonical URL and every combination of parent domain and path prefix. A blocked Bloom filter
discards nearly all candidates map-side. An exact hash join then verifies the rest, so false
positives cost time but never change a verdict (Putze, Sanders and Singler,
"Cache-, hash- and space-efficient Bloom filters", 2007).
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.evaluation import pushdown_barrier
from tablekit.functions.literals import array_literal
from tablekit.functions.offsets import offset_bit
from tablekit.llm.frames import unnest_row
from tablekit.operators.joins import lookup_join
from tablekit.storage import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
# Query parameters used only to track the traffic source.
TRACKING_PARAMETERS = "utm_[a-z]+|fbclid|gclid|msclkid|ref"

_WORDS_PER_BLOCK = 8
_BYTES_PER_BLOCK = 8 * _WORDS_PER_BLOCK
_KEYS_PER_BLOCK = 32
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class BlockedBloomFilter:
    """Bloom filter that maps each key to one 64-byte block (a cache line).

    A key sets one bit in each of its block's eight words. ``words`` is a single-row DataFrame
    holding all blocks in one array.
    """

    words: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys: DataFrame, blocks: int) -> "BlockedBloomFilter":
        """Build a filter of ``blocks`` blocks from the ``key`` column, ORing bits across tasks."""
        word_cols = [f"word_{word}" for word in range(_WORDS_PER_BLOCK)]
        key_hash = F.xxhash64("key")
        bits = (_bit(key_hash, word) for word in range(_WORDS_PER_BLOCK))
        empty_blocks = keys.sparkSession.range(blocks).select(
            "id", *(F.lit(0) for _ in word_cols)
        )
        merged_blocks = (
            empty_blocks.union(keys.select(_block(key_hash, blocks), *bits))
            .toDF("block", *word_cols)
            .groupBy("block")
            .agg(F.array(*map(F.bit_or, word_cols)).alias("words"))
        )
        sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "words")))
        return cls(
            materialize(
                merged_blocks.agg(F.flatten(sorted_blocks["words"]).alias("words"))
            ),
            blocks,
        )

    def passing(self, keys: Column, words: Column) -> Column:
        """Return the elements of ``keys`` that might be in the filter's bit array ``words``."""

        def might_contain(key: Column) -> Column:
            key_hash = F.xxhash64(key)
            block_start = (_block(key_hash, self.blocks) * _WORDS_PER_BLOCK).cast("int")
            bit_checks = (
                F.get(words, block_start + word).bitwiseAND(_bit(key_hash, word)) != 0
                for word in range(_WORDS_PER_BLOCK)
            )
            return reduce(operator.and_, bit_checks)

        return F.filter(keys, might_contain)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL so that equivalent URLs compare equal.

    Removes the scheme, user info, default port, ``www.``, duplicate and trailing slashes, fragment
    and tracking parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443))?$", ""
    )
    path = F.regexp_replace(url_path(url), "/(?=/|$)", "")
    parameters = F.filter(
        F.split(_url_part(url, 3), "&"),
        lambda parameter: ~parameter.rlike(f"^(?:{TRACKING_PARAMETERS})?(?:=|$)"),
    )
    return F.concat(
        host, path, F.rtrim(F.concat(F.lit("?"), _joined(parameters)), F.lit("?"))
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_filter_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` based on each page's ``url``.

    A row of ``rules`` (verdict, host, path) matches its host and all subdomains when its path is a
    prefix of the page's path. The longest match sets the verdict, and ``rule`` holds its host and
    path. Ties go to block rules, then to the lexicographically last rule. If no rule matches, a
    page is blocked when it is ``listed``: a ``url`` in ``blocked_urls`` has the same canonical form.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Rules and
    blocklisted URLs without a host are ignored, as are rules without a verdict. A null rule path
    matches every path. Duplicate pages are preserved, and existing columns with any of the five
    output names are overwritten.

    The Bloom filter uses two bytes per key, capped at ``max_filter_bytes``; a larger list only
    sends more false positives to the join. Candidate key sets are deduplicated before the join, so
    a hot host contributes one row. The result is broadcast only if its measured size is small.
    """
    entries = materialize(_entries(rules, blocked_urls))
    num_entries, max_host_labels, path_lengths = entries.agg(
        F.count("*"), F.max("host_labels"), F.collect_set("path_length")
    ).first()
    blocks = max(
        min(
            math.ceil(num_entries / _KEYS_PER_BLOCK),
            max_filter_bytes // _BYTES_PER_BLOCK,
        ),
        1,
    )
    bloom = BlockedBloomFilter.of(entries, blocks)

    url = F.col("url").cast("string")
    parsed = pages.select(
        F.struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        _url_key(url).alias("url_key"),
        bloom.words.scalar().alias("words"),
    )
    keys = F.array_append(
        _candidate_rule_keys(max_host_labels or 0, sorted(path_lengths)),
        F.col("url_key"),
    )
    hits = pushdown_barrier(bloom.passing(keys, F.col("words"))).alias("hits")
    probed = parsed.select("row", "host", "path", hits)

    candidates = (
        probed.select("hits").distinct().select("hits", F.explode("hits").alias("key"))
    )
    rule_priority = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = materialize(
        lookup_join(
            candidates, entries.select("key", "rule", "verdict"), ["key"], "inner"
        )
        .groupBy("hits")
        .agg(
            F.max(rule_priority).alias("best"), F.max(F.isnull("rule")).alias("listed")
        )
        .select("hits", "best.rule", "best.verdict", "listed")
    )
    classified = lookup_join(probed, best_matches, ["hits"]).fillna(
        {"verdict": ALLOW, "listed": False}
    )
    return unnest_row(classified, ["host", "path", "rule", "verdict", "listed"])


def _block(key_hash: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key_hash), F.lit(blocks))


def _bit(key_hash: Column, word: int) -> Column:
    return offset_bit(F.shiftright(key_hash, 6 * word))


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _joined(parameters: Column) -> Column:
    return F.array_join(F.sort_array(parameters), "&")


def _url_key(url: Column) -> Column:
    return F.concat(F.lit("#"), canonical_url(url))


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. Hosts contain neither its ``?`` nor the ``#`` prefix of URL keys."""
    return F.concat(host, F.lit("?"), path)


def _candidate_rule_keys(max_host_labels: int, path_lengths: list[int]) -> Column:
    """Return all rule keys that could match a page, given rule host depths and path lengths."""
    depths = array_literal(range(1, max_host_labels + 1), "int")
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    prefix_lengths = F.filter(
        array_literal(path_lengths, "int"), lambda length: length <= F.length("path")
    )

    def build_domain_keys(domain: Column) -> Column:
        return F.transform(
            prefix_lengths, lambda length: _rule_key(domain, F.left("path", length))
        )

    return F.flatten(F.transform(F.array_distinct(domains), build_domain_keys))


def _entries(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    entries = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull()).select(
        _rule_key(host, path).alias("key"),
        F.concat(host, path).alias("rule"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("host_labels"),
        F.length(path).alias("path_length"),
    )
    if blocked_urls is not None:
        url = F.col("url").cast("string")
        blocklist_entries = blocked_urls.filter(url_host(url) != "").select(
            _url_key(url).alias("key"), F.lit(BLOCK).alias("verdict")
        )
        entries = entries.unionByName(blocklist_entries, allowMissingColumns=True)
    return entries.distinct()
