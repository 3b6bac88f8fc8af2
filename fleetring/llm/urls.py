"""URL filtering: explicit host and path rules first, then association rules mined from labels."""

import string
from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    md5,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from fleetring.llm.frames import (
    broadcast_if_small,
    restore_columns,
    stash_columns,
    stored,
    materialize_result,
)

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
RULE_SCHEMA = "tokens array<string>, support double, confidence double"
TOKENS_PER_GROUP = 3


def split_url(url: Column) -> dict[str, Column]:
    """Split a URL into ``host`` (ASCII-lowercased), ``path`` and ``query``; all empty if it is null or lacks ``://``."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
        "query": query,
    }


def tokenize_url(url: Column) -> Column:
    """Return the distinct alphanumeric tokens, each prefixed with its URL part, such as ``host:casino``."""

    def tokenize_part(name: str, part: Column) -> Column:
        tokens = regexp_extract_all(lower(part), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{name}:"), token))

    return array_distinct(
        concat(*(tokenize_part(name, part) for name, part in split_url(url).items()))
    )


def _url_key() -> Column:
    return unhex(md5(coalesce("url", lit(""))))


def _build_postings(urls: DataFrame, *extra_cols: str) -> DataFrame:
    return urls.select(_url_key().alias("url_key"), *extra_cols, "url").select(
        "url_key", *extra_cols, explode(tokenize_url(col("url"))).alias("token")
    )


def _estimate_rule_bytes() -> Column:
    return octet_length(array_join("tokens", " ")) + 16 * size("tokens") + 96


def _build_baskets(
    urls: DataFrame, vocabulary: DataFrame, *extra_cols: str
) -> DataFrame:
    """Collect each distinct URL's tokens into sorted ``items``, keeping only those in ``vocabulary.token``."""
    postings = _build_postings(urls, *extra_cols).join(
        broadcast_if_small(vocabulary, octet_length("token") + 48), "token"
    )
    return postings.groupBy("url_key", *extra_cols).agg(
        sort_array(collect_list("token")).alias("items")
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to the rules whose ``tokens`` are a subset of its ``items``.

    The inverted index stores each rule only under its rarest token (the one in the fewest rules).
    A token that most URLs contain, such as ``host:com``, therefore yields few candidate rules.
    """
    rule_tokens = rules.withColumn("token", explode("tokens"))
    rarest_token = min_by("token", struct("count", "token")).alias("token")
    index = stored(
        rule_tokens.join(rule_tokens.groupBy("token").count(), "token")
        .groupBy(*rules.columns)
        .agg(rarest_token)
    )
    candidates = baskets.withColumn("token", explode("items")).join(
        broadcast_if_small(index, _estimate_rule_bytes()), "token"
    )
    return candidates.filter(size(array_except("tokens", "items")) == 0).drop("token")


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.0005,
    min_count: int = 12,
    min_confidence: float = 0.8,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine itemsets of up to ``max_tokens`` ``url`` tokens that predict ``unwanted``; see ``RULE_SCHEMA``.

    A rule must match at least ``min_count`` unwanted URLs, and those must make up at least
    ``min_support`` of all labelled URLs. At least ``min_confidence`` of the URLs it matches must be
    unwanted, and it is pruned if a subset of its tokens is also a rule. All tokens of all URLs are
    considered. Tokens that occur in exactly the same URLs are indistinguishable by label, so
    multi-token rules use only the first of them in sort order.

    Rows with a null URL or label are ignored. Duplicate URLs count once, as unwanted if a majority
    of their rows are. The result is empty if there are too few unwanted URLs.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")

    def mine_rules() -> DataFrame:
        valid_rows = labelled.select(
            "url", col("unwanted").cast("int").alias("unwanted")
        ).dropna()
        urls = stored(
            valid_rows.groupBy("url").agg((avg("unwanted") > 0.5).alias("unwanted"))
        )
        n_urls = urls.count()
        min_unwanted = max(min_count, min_support * n_urls, 1)
        is_frequent = col("n_unwanted") >= min_unwanted
        is_confident = col("confidence") >= min_confidence

        url_set_key = struct("n_unwanted", "url_hashes")
        tokens = _build_postings(urls, "unwanted").groupBy("token")
        tokens = stored(
            tokens.agg(
                *_rule_aggregations(), bit_xor(xxhash64("url_key")).alias("url_hashes")
            ).filter(is_frequent)
        )
        rules = tokens.filter(is_confident).select(
            array("token").alias("tokens"), "n_unwanted", "confidence"
        )
        candidate_tokens = (
            tokens.filter(~is_confident)
            .groupBy(url_set_key)
            .agg(F.min("token").alias("token"))
            .select("token")
        )

        baskets = stored(
            _build_baskets(urls, candidate_tokens, "unwanted").drop("url_key")
        )
        transactions = _split_long_baskets(baskets.filter("unwanted"), max_tokens)
        if (n_transactions := transactions.count()) >= min_unwanted:
            itemsets = (
                FPGrowth(minSupport=(min_unwanted - 0.5) / n_transactions)
                .fit(transactions)
                .freqItemsets
            )
            candidates = itemsets.filter(size("items").between(2, max_tokens)).select(
                sort_array("items")
            )
            rule_stats = (
                _match_rules(baskets, stored(candidates.toDF("tokens")))
                .groupBy("tokens")
                .agg(*_rule_aggregations())
            )
            rules = rules.union(
                _drop_redundant_rules(
                    stored(rule_stats.filter(is_frequent & is_confident))
                )
            )
        return rules.select(
            "tokens", (col("n_unwanted") / n_urls).alias("support"), "confidence"
        )

    return materialize_result(labelled.sparkSession, mine_rules)


def _rule_aggregations() -> list[Column]:
    return [
        count_if("unwanted").alias("n_unwanted"),
        avg(col("unwanted").cast("int")).alias("confidence"),
    ]


def _split_long_baskets(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Split each basket into short ones that together cover every combination of ``max_tokens`` items.

    FP-growth takes time exponential in basket length, so a long basket is split into groups and
    each combination of ``max_tokens`` groups becomes a basket. This can overcount an itemset but
    never undercounts it, and the candidates are recounted afterwards.
    """
    n_groups = greatest(
        ceil(size("whole") / TOKENS_PER_GROUP).cast("int"), lit(max_tokens)
    )
    group_items = F.slice(
        "whole", (col("group") - 1) * TOKENS_PER_GROUP + 1, TOKENS_PER_GROUP
    )
    combinations = baskets.select("items", lit(0), array().cast("array<string>")).toDF(
        "whole", "group", "items"
    )
    for n_remaining in reversed(range(max_tokens)):
        combinations = combinations.withColumn(
            "group", explode(sequence(col("group") + 1, n_groups - n_remaining))
        )
        combinations = combinations.withColumn("items", concat("items", group_items))
    return combinations.select("items")


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    tokens = rules.select("tokens")
    redundant = _match_rules(tokens.toDF("items"), tokens).filter(
        size("tokens") < size("items")
    )
    return rules.join(
        redundant.select(col("items").alias("tokens")), "tokens", "left_anti"
    )


def _longest_matching_rule(explicit_rules: Mapping[str, str]) -> Column:
    cases = []
    for rule in sorted(explicit_rules, key=lambda rule: (-len(rule), rule)):
        if explicit_rules[rule] not in ("allow", "block"):
            raise ValueError(f"the verdict of {rule!r} must be allow or block")
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(slash + path)
        cases.append(
            when(
                is_match,
                struct(
                    lit(rule).alias("rule"), lit(explicit_rules[rule]).alias("verdict")
                ),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule string, verdict string>"))


def filter_urls(
    pages: DataFrame, block_rules: DataFrame, explicit_rules: Mapping[str, str]
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    ``explicit_rules`` maps rules such as ``example.org/ads/`` to allow or block. A rule matches its
    host and all subdomains by path prefix, and the longest match takes precedence. If none matches,
    ``rule`` is null and the URL is blocked if any of the mined ``block_rules`` matches. The mined
    match with the highest confidence is always reported; ties are broken by higher support, then
    by tokens.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Long URLs are
    not truncated, duplicate rows get the same verdict, and empty input produces empty output.
    """
    vocabulary = block_rules.select(explode("tokens").alias("token")).distinct()
    matches = _match_rules(
        _build_baskets(pages.select("url").distinct(), vocabulary), block_rules
    )
    best_matches = matches.groupBy("url_key").agg(
        F.max(struct("confidence", "support", "tokens")).alias("best")
    )
    best_matches = broadcast_if_small(
        stored(best_matches.select("url_key", "best.confidence", "best.tokens")),
        _estimate_rule_bytes(),
    )

    joined = stash_columns(pages, url_key=_url_key(), **split_url(col("url"))).join(
        best_matches, "url_key", "left"
    )
    mined_verdict = when(col("tokens").isNull(), "allow").otherwise("block")
    classified = joined.withColumn(
        "listed", _longest_matching_rule(explicit_rules)
    ).withColumns(
        {
            "rule": col("listed.rule"),
            "verdict": coalesce("listed.verdict", mined_verdict),
            "mined_rule": array_join("tokens", " "),
        }
    )
    return restore_columns(
        pages, classified, "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )
