"""Allow or block URLs using explicit rules, falling back to association rules mined from labelled URLs.

Everything runs in the JVM. Both kinds of rules are tables of any size and are matched by equi-joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.names import quoted
from leafline.functions.text import ascii_lower
from leafline.llm.itemsets import find_candidate_itemsets
from leafline.operators.joins import lookup
from leafline.runtime import Scratch, materialize
from leafline.sources.tables import create_local_dataframe

_RULES_SCHEMA = "items array<string>, anchor string, support bigint, confidence double"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into sorted, distinct runs of letters, e.g. ``host:casino``, ``path:en`` and ``query:ref``."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def mine_url_rules(
    examples: DataFrame,
    url_column: str = "url",
    label_column: str = "blocked",
    min_support: float = 0.001,
    min_examples: int = 5,
    min_confidence: float = 0.7,
    max_items: int = 3,
    max_basket_size: int = 10,
) -> DataFrame:
    """Mine association rules of up to ``max_items`` tokens that predict blocked URLs, using all examples.

    A rule's ``support`` is the number of blocked examples that contain its ``items``. It must reach both
    ``min_examples`` and the fraction ``min_support`` of all blocked examples. Its ``confidence`` is the
    fraction of matching examples that are blocked. A rule is pruned if a subset of its items has equal
    or higher confidence. Its ``anchor`` is its rarest token, which serves as the join key for matching.

    Tokens that occur in exactly the same examples are mined as one, and FP-growth receives at most
    ``max_basket_size`` tokens at a time. The rules are still identical to those of an exhaustive search.

    Null labels are ignored, a null URL has no tokens, and duplicate rows are counted separately. The
    result is empty if there are too few blocked examples.
    """
    spark = examples.sparkSession
    labelled = examples.select(
        url_tokens(quoted(url_column)), quoted(label_column).cast("boolean")
    )
    baskets = labelled.toDF("tokens", "label").dropna().groupBy("tokens")
    baskets = baskets.agg(
        F.count("*").alias("seen"), F.count_if("label").alias("blocked")
    )
    baskets = baskets.withColumn("lot", F.xxhash64("tokens"))
    agg_exprs = [
        F.sum("blocked").alias("support"),
        (F.sum("blocked") / F.sum("seen")).alias("confidence"),
    ]
    with Scratch(spark) as scratch:
        baskets, totals = scratch.store_measured(
            baskets, blocked=F.zeroifnull(F.sum("blocked"))
        )
        min_count = max(min_examples, min_support * totals["blocked"], 1)
        if min_count > totals["blocked"]:
            return create_local_dataframe(spark, [], _RULES_SCHEMA)
        postings = baskets.select(
            "lot", "seen", "blocked", F.explode("tokens").alias("token")
        )
        token_stats = postings.groupBy("token").agg(
            *agg_exprs, F.bit_xor("lot").alias("holders")
        )
        token_stats = scratch.store(token_stats.filter(F.col("support") >= min_count))
        canonical_tokens = scratch.store(
            token_stats.groupBy("holders", "confidence").agg(
                F.min("token").alias("token")
            )
        )
        itemsets = find_candidate_itemsets(
            _build_blocked_baskets(postings, canonical_tokens),
            min_count,
            max_items,
            max_basket_size,
            scratch,
        )
        itemsets = scratch.store(_with_anchor_token(itemsets, token_stats))
        rules = (
            _match_rules(baskets, itemsets).groupBy("items", "anchor").agg(*agg_exprs)
        )
        rules = scratch.store(
            rules.filter(
                (F.col("support") >= min_count)
                & (F.col("confidence") >= min_confidence)
            )
        )
        subrules = _match_rules(
            rules.selectExpr("items tokens", "confidence own_confidence"), rules
        )
        redundant = subrules.filter(
            "items != tokens and confidence >= own_confidence"
        ).selectExpr("tokens items")
        rules = _expand_equivalent_tokens(
            rules.join(redundant, "items", "anti").drop("anchor"),
            token_stats,
            canonical_tokens,
            max_items,
        )
        return materialize(
            _with_anchor_token(rules, token_stats).select(
                "items", "anchor", "support", "confidence"
            )
        )


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    Each of ``listed_rules`` has a ``host``, a ``path`` and a ``verdict``, and matches by path prefix on
    that host and its subdomains. The longest match sets the verdict and is reported as ``rule``; ties go
    to the longer host, then to ``block``. With no match, the verdict is ``block`` if the URL contains all
    items of any of ``mined_rules``, and ``allow`` otherwise. The matching mined rule with the highest
    confidence is reported in either case.

    A null URL, or one without ``://``, has an empty host and path and is allowed. URLs are not truncated.
    Rows with null or duplicate ids are preserved. Other columns are ignored, and empty input returns no
    rows. Rules are matched once per distinct address and token set, so a frequent host does not cause skew.
    """
    url = quoted(url_column)
    urls = pages.select(
        quoted(id_column), url_host(url), url_path(url), url_tokens(url)
    )
    urls = materialize(urls.toDF("id", "host", "path", "tokens"))
    best_mined = _match_rules(urls.select("tokens").distinct(), mined_rules).groupBy(
        "tokens"
    )
    best_mined = best_mined.agg(
        F.max(F.struct("confidence", "support", "items")).alias("mined")
    )
    joined = lookup(
        lookup(urls, _find_longest_listed_match(urls, listed_rules), ["host", "path"]),
        best_mined,
        ["tokens"],
    )
    return joined.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "listed.rule",
        F.coalesce(
            "listed.verdict", F.when(F.isnull("mined"), "allow").otherwise("block")
        ).alias("verdict"),
        F.array_join("mined.items", " ").alias("mined_rule"),
        "mined.confidence",
    )


def create_listed_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of rules from ``(host, path, verdict)`` tuples."""
    return create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)


def _build_blocked_baskets(
    postings: DataFrame, canonical_tokens: DataFrame
) -> DataFrame:
    """Build baskets of canonical tokens from the blocked examples.

    A token with confidence 1 gets its own basket, since no longer rule can improve on it.
    """
    singleton = F.when(F.col("confidence") == 1, F.col("token")).alias("alone")
    baskets = (
        postings.filter("blocked > 0")
        .join(canonical_tokens, "token")
        .groupBy("lot", "blocked", singleton)
    )
    return baskets.agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    ).selectExpr("tokens", "blocked copies")


def _expand_equivalent_tokens(
    rules: DataFrame,
    token_stats: DataFrame,
    canonical_tokens: DataFrame,
    max_items: int,
) -> DataFrame:
    """Expand each rule into every combination of the tokens that its canonical items represent."""
    equivalents = (
        token_stats.selectExpr("holders", "token twin")
        .join(canonical_tokens, "holders")
        .select("token", "twin")
    )
    for position in range(max_items):
        substituted = F.transform(
            "items",
            lambda item: F.when(item == F.col("token"), F.col("twin")).otherwise(item),
        )
        rules = rules.withColumn("token", F.get("items", position)).join(
            equivalents, "token", "left"
        )
        rules = rules.withColumn("items", substituted).drop("token", "twin")
    return rules.withColumn("items", F.sort_array("items"))


def _with_anchor_token(itemsets: DataFrame, token_stats: DataFrame) -> DataFrame:
    token_counts = token_stats.selectExpr("token", "support / confidence as seen")
    postings = itemsets.withColumn("token", F.explode("items")).join(
        token_counts, "token"
    )
    return postings.groupBy(itemsets.columns).agg(
        F.min_by("token", F.struct("seen", "token")).alias("anchor")
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each basket to the rules whose ``items`` are a subset of its ``tokens``, joining on the anchor token."""
    candidates = baskets.withColumn("anchor", F.explode("tokens")).join(rules, "anchor")
    return candidates.filter(F.size(F.array_except("items", "tokens")) == 0)


def _find_longest_listed_match(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    rules = listed_rules.selectExpr("host domain", "path prefix", "verdict").dropna()
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *[F.substring_index("host", ".", -1 - depth) for depth in range(max_depth)]
        )
    )
    candidates = urls.select("host", "path", F.explode(domains).alias("domain")).join(
        rules, "domain"
    )
    rule_name = F.concat("domain", "prefix")
    longest_match = F.max(
        F.struct(
            F.length(rule_name), F.length("domain"), "verdict", rule_name.alias("rule")
        )
    )
    return (
        candidates.filter(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(longest_match.alias("listed"))
    )
