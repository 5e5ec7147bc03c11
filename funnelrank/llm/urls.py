"""URL-based page filtering using only built-in Spark functions.

A URL can match a rule only through a few lookup keys: its host suffixes combined with its path prefixes. All keys
in the corpus are known in advance, so a Bloom filter cascade gives an exact membership test, and pages are
classified during the scan without a join or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelrank.config import require
from funnelrank.functions.constants import typed_literal
from funnelrank.llm.bloom_cascade import BloomCascade
from funnelrank.llm.frames import expand_struct, lower_ascii, materialize_with_metrics
from funnelrank.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

# A cascade with this many keys takes about 12 MB and is embedded in the query plan.
MAX_CASCADE_KEYS = 10_000_000

# Hostname keywords that indicate adult, gambling, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "betting",
    "casino",
    "poker",
    "pills",
    "ads",
    "spam",
)

_BLOCKLIST = "blocklist"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULE_SHAPES_TYPE = "array<struct<kind string, labels int, characters int>>"


def url_parts(url: Column) -> list[Column]:
    """Extract the lowercased ``host`` and the ``path``. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    return [lower_ascii(host).alias("host"), path.alias("path")]


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``classify_urls`` from a short list of ``(verdict, host, path)`` tuples."""
    rule_dicts = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    rows = typed_literal(
        rule_dicts, "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def find_hosts_by_keyword(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Build a blocklist of each distinct ``host`` in ``pages`` with a dot- or hyphen-delimited part in ``keywords``."""
    hosts = pages.select(_normalize_host(url_parts(F.col("url"))[0]).alias("host"))
    return hosts.filter(
        F.arrays_overlap(
            F.split("host", "[.-]"), typed_literal(keywords, "array<string>")
        )
    ).distinct()


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    *,
    max_cascade_keys: int = MAX_CASCADE_KEYS,
) -> DataFrame:
    """Classify pages by ``url``, adding ``host``, ``path``, ``rule`` and ``verdict`` columns.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest match is applied and reported in ``rule``;
    block rules win ties. If no rule matches, a page is blocked if its host (ignoring user info, port and trailing
    dot) equals or is a subdomain of a ``host`` in ``blocklist``, and allowed otherwise.

    Null or malformed URLs match nothing and are allowed. Entries without a host are ignored, and a rule without a
    path matches every path. Above ``max_cascade_keys`` entries, a join replaces the cascade, with the same result.
    """
    host = lower_ascii(F.col("host")).alias("host")
    verdict = F.col("verdict")
    entries = rules.select(
        F.when(verdict.isin(ALLOW, BLOCK), verdict).alias("kind"),
        host,
        F.coalesce("path", F.lit("")).alias("path"),
    ).union(blocklist.select(F.lit(_BLOCKLIST), host, F.lit("")))
    shape = F.struct(
        "kind",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("characters"),
    )
    rule_keys, metrics = materialize_with_metrics(
        entries.filter("host != ''").withColumn(
            "key", _key(F.col("kind"), F.col("host"), F.col("path"))
        ),
        count=F.count("*"),
        shapes=F.to_json(F.collect_set(shape)),
        malformed=F.count_if(F.col("kind").isNull() | F.col("path").rlike("^[^/]")),
    )
    require(
        not metrics["malformed"],
        "a rule needs the verdict allow or block, and a path that starts with /",
    )

    parsed = pages.select(F.struct("*").alias("page"), *url_parts(F.col("url")))
    keys = F.transform(
        F.from_json(F.lit(metrics["shapes"]), _RULE_SHAPES_TYPE), _lookup_key_for_shape
    )
    candidates = parsed.select("host", "path", F.explode(keys).alias("key"))
    if metrics["count"] <= max_cascade_keys:
        matched = parsed.withColumn(
            "best",
            F.array_max(
                F.filter(keys, BloomCascade.of(rule_keys, candidates).contains)
            ),
        )
    else:
        matching_keys = join_lookup(
            candidates, rule_keys.select("key").distinct(), ["key"], "left_semi"
        )
        best_matches = matching_keys.groupBy("host", "path").agg(
            F.max("key").alias("best")
        )
        matched = join_lookup(
            parsed, best_matches, ["host", "path"], spread_by=["page.url"]
        )

    kind = F.col("best.kind")
    rule = F.when(kind != _BLOCKLIST, F.col("best.entry")).alias("rule")
    page_verdict = F.when(kind != ALLOW, BLOCK).otherwise(ALLOW).alias("verdict")
    return expand_struct(
        matched, F.struct("host", "path", rule, page_verdict), keep="page.*"
    )


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _key(kind: Column, host: Column, path: Column) -> Column:
    """Build an entry's lookup key. If a URL matches several keys, the greatest takes precedence."""
    entry = F.concat(host, path)
    precedence = F.when(kind == _BLOCKLIST, 0).otherwise(F.length(entry))
    return F.struct(
        precedence.alias("precedence"), kind.alias("kind"), entry.alias("entry")
    )


def _lookup_key_for_shape(shape: Column) -> Column:
    """Build a URL's only candidate key for a rule shape (kind, host label count and path length)."""
    host = F.when(
        shape["kind"] == _BLOCKLIST, _normalize_host(F.col("host"))
    ).otherwise(F.col("host"))
    host_suffix = F.call_function("substring_index", host, F.lit("."), -shape["labels"])
    return _key(
        shape["kind"], host_suffix, F.substring("path", F.lit(1), shape["characters"])
    )
