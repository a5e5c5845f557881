"""Classify URLs using hand-written site rules and association rules mined from labelled URLs.

FP-growth finds token itemsets that are frequent among unwanted URLs. Those with enough support and
confidence become rules. An inverted index keys each rule by its rarest token, so a URL is compared
only with the rules indexed under its own tokens.

FP-growth enumerates every subset of a frequent itemset, so it runs only on URLs with at most
`max_tokens` frequent tokens. Longer URLs are mined level-wise, one token at a time. Every frequent
itemset is either frequent among the short URLs or occurs in a long one, so no rule is missed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from faresift.llm.documents import materialize_for_join
from faresift.llm.texts import unique_column_name
from faresift.operators.joins import lookup_join
from faresift.runtime import materialise, create_small_dataframe, ensure_parallelism

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "tokens array<string>, rarest string, support bigint, confidence double"
# Row limit for broadcasting rules or matches. Token count and length are capped, bounding the size.
BROADCAST_RULES = 200_000

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"


class SiteRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must match at least a `min_support` fraction of the unwanted URLs, and no fewer than
    `min_count`. At least a `min_confidence` fraction of the labelled URLs it matches must be
    unwanted. It has at most `max_tokens` tokens, taken from anywhere in a URL of any length.
    """

    min_support: float = 0.002
    min_count: int = 10
    min_confidence: float = 0.8
    max_tokens: int = 8


def extract_host(url: Column | str) -> Column:
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    return _part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct words and numbers in a URL as `host:x`, `path:x` and `query:x` tokens.

    Long words and numbers are split every 32 characters, which bounds the size of a rule.
    """

    def tokenize_part(group: int, prefix: str) -> Column:
        pattern = F.lit(r"\p{L}{1,32}|\p{N}{1,32}")
        words = F.regexp_extract_all(F.lower(_part(url, group)), pattern, 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine rules of the form "a URL with all `tokens` is unwanted" from `url` and `unwanted` columns.

    A rule is pruned if a rule on a proper subset of its tokens has equal or higher confidence.
    Rows with a null label are skipped and duplicate rows each count. The result is empty if there
    are too few unwanted rows.
    """
    baskets_df = materialise(
        labelled.filter("unwanted IS NOT NULL").select(
            F.monotonically_increasing_id().alias("row"),
            tokenize_url("url").alias("has"),
            "unwanted",
        )
    )
    n_unwanted = baskets_df.filter("unwanted").count()
    min_count = max(config.min_count, config.min_support * n_unwanted, 1)
    if n_unwanted < min_count:
        return create_small_dataframe(labelled.sparkSession, [], RULES_SCHEMA)

    postings_df = baskets_df.select("row", "unwanted", F.explode("has").alias("token"))
    frequent_tokens_df = materialise(
        _filter_by_support(postings_df.groupBy("token"), min_count)
    )
    tokens_by_rarity = F.sort_array(F.collect_list(F.struct("covered", "token")))[
        "token"
    ]
    unwanted_df = materialise(
        lookup_join(
            postings_df.filter("unwanted"), frequent_tokens_df, ["token"], "row"
        )
        .dropna(subset="support")
        .groupBy("row")
        .agg(tokens_by_rarity.alias("has"))
        .drop("row")
    )
    is_long = F.size("has") > config.max_tokens
    itemset_dfs = [
        *_mine_fp_growth_itemsets(
            unwanted_df.filter(~is_long), frequent_tokens_df, baskets_df, min_count
        ),
        *_mine_levelwise_itemsets(
            unwanted_df.filter(is_long), config.max_tokens, baskets_df, min_count
        ),
    ]
    if not itemset_dfs:
        return create_small_dataframe(labelled.sparkSession, [], RULES_SCHEMA)
    confidence = (F.col("support") / F.col("covered")).alias("confidence")
    rules_df = materialise(
        reduce(DataFrame.unionByName, itemset_dfs)
        .select(F.sort_array("tokens").alias("tokens"), "rarest", "support", confidence)
        .filter(F.col("confidence") >= config.min_confidence)
        .distinct()
    )
    supersets_df = rules_df.selectExpr("tokens AS has", "confidence AS own")
    redundant_df = _match_rules(supersets_df, rules_df).filter(
        "size(tokens) < size(has) AND confidence >= own"
    )
    return rules_df.join(
        redundant_df.selectExpr("has AS tokens"), "tokens", "left_anti"
    )


def classify_urls(
    pages_df: DataFrame, mined_rules_df: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` to rows with a `url`.

    The longest matching site `rule` takes precedence, with ties broken by the longer host.
    Otherwise a URL is blocked if any mined rule matches and allowed if none does; the match with
    the highest confidence is reported. A null URL or one without `://` has an empty host and path
    and is allowed. Duplicate rows are kept.
    """
    join_key = unique_column_name(pages_df, "url_digest")
    best_col = unique_column_name(pages_df, "best")
    digest = F.unhex(F.md5("url")).alias(join_key)
    best_rule = F.max(F.struct("confidence", "support", "tokens")).alias(best_col)
    baskets_df = pages_df.select(digest, tokenize_url("url").alias("has"))
    matched_df = (
        _match_rules(baskets_df, mined_rules_df).groupBy(join_key).agg(best_rule)
    )

    rule = F.lit(None).cast("string")
    verdict = F.when(F.isnull(best_col), ALLOW).otherwise(BLOCK)
    for site in sorted(
        site_rules, key=lambda site: (len(site.host + site.path), len(site.host))
    ):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{site.host}")
        is_match = host_matches & F.col("path").startswith(site.path)
        rule = F.when(is_match, site.host + site.path).otherwise(rule)
        verdict = F.when(is_match, site.verdict).otherwise(verdict)
    mined_rule_cols = {
        "mined_rule": F.col(best_col)["tokens"],
        "confidence": F.col(best_col)["confidence"],
    }
    return (
        pages_df.select("*", digest)
        .join(materialize_for_join(matched_df, BROADCAST_RULES), join_key, "left")
        .withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumns({"rule": rule, "verdict": verdict, **mined_rule_cols})
        .drop(join_key, best_col)
    )


def _part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _filter_by_support(grouped: GroupedData, min_count: float) -> DataFrame:
    """Count unwanted (`support`) and total (`covered`) rows, keeping groups with enough support."""
    counts_df = grouped.agg(
        F.count_if("unwanted").alias("support"), F.count("*").alias("covered")
    )
    return counts_df.filter(F.col("support") >= min_count)


def _mine_fp_growth_itemsets(
    short_urls_df: DataFrame,
    frequent_tokens_df: DataFrame,
    baskets_df: DataFrame,
    min_count: float,
) -> Iterator[DataFrame]:
    """Yield the itemsets that FP-growth finds in the short URLs, with counts over all baskets."""
    if (n_short := short_urls_df.count()) < min_count:
        return
    model = FPGrowth(itemsCol="has", minSupport=(min_count - 0.5) / n_short).fit(
        short_urls_df
    )
    itemset_tokens_df = model.freqItemsets.selectExpr(
        "items AS tokens", "explode(items) AS token"
    )
    candidates_df = (
        lookup_join(itemset_tokens_df, frequent_tokens_df, ["token"], "tokens")
        .groupBy("tokens")
        .agg(F.expr("min_by(token, struct(covered, token)) AS rarest"))
    )
    yield _filter_by_support(
        _match_rules(baskets_df, candidates_df).groupBy("tokens", "rarest"), min_count
    )


def _mine_levelwise_itemsets(
    long_urls_df: DataFrame, max_tokens: int, baskets_df: DataFrame, min_count: float
) -> Iterator[DataFrame]:
    """Yield the itemsets in the long URLs one size at a time, with counts over all baskets.

    Itemsets are extended from their rarest token to more frequent ones. An extension is pruned
    unless the new token excludes at least one wanted URL, because every rule built from it would
    be at least as confident without that token.
    """
    if long_urls_df.isEmpty():
        return
    long_urls_df = materialise(long_urls_df.distinct())
    extensions_df = long_urls_df.selectExpr(
        "array() AS tokens", "bigint(NULL) AS wanted", "explode(has) AS token"
    )
    remaining_tokens_sql = (
        "slice(has, int(array_position(has, element_at(tokens, -1))) + 1, size(has))"
    )
    for _ in range(max_tokens):
        candidates_df = extensions_df.selectExpr(
            "concat(tokens, array(token)) AS tokens", "wanted"
        ).distinct()
        matches_df = _match_rules(
            baskets_df, candidates_df.withColumn("rarest", F.col("tokens")[0])
        )
        counts_df = _filter_by_support(
            matches_df.groupBy("tokens", "rarest", "wanted"), min_count
        )
        itemsets_df = materialise(
            counts_df.filter("NOT (wanted <=> covered - support)").drop("wanted")
        )
        if itemsets_df.isEmpty():
            return
        yield itemsets_df
        extensions_df = _match_rules(
            long_urls_df, itemsets_df.filter("covered > support")
        ).selectExpr(
            "tokens",
            "covered - support AS wanted",
            f"explode({remaining_tokens_sql}) AS token",
        )


def _match_rules(baskets_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each basket to the rules whose `tokens` are a subset of `has`, via the inverted index."""
    index_df = materialize_for_join(rules_df, BROADCAST_RULES)
    postings_df = ensure_parallelism(baskets_df, "has").withColumn(
        "rarest", F.explode("has")
    )
    return postings_df.join(index_df, "rarest").filter(
        "size(array_except(tokens, has)) = 0"
    )
