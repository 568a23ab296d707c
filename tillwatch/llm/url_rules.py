"""Classify URLs with hand-written site rules, falling back to association rules mined from labelled URLs.

Each URL is treated as a basket of tokens, such as ``host:casino`` and ``path:download``. FP-growth finds the itemsets
associated with blocked URLs. Rules are matched through an inverted index keyed on each rule's rarest token, so a URL
is checked against only a few candidates. No Python runs on the executors.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import multiset_hash, named
from tillwatch.llm.frames import let, sanitize_text, with_lookup_columns
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, text: str) -> Self:
        """A rule written like "allow example.net/en/"."""
        if not (
            match := re.fullmatch(rf"\s*({ALLOW}|{BLOCK})\s+([^/\s]+)(/\S*)\s*", text)
        ):
            raise ValueError(
                f"expected a rule such as 'allow example.net/en/', not {text!r}"
            )
        return cls(*match.groups())

    def __str__(self) -> str:
        return self.host + self.path


def parse_url(url: Column | str) -> tuple[Column, Column, Column]:
    """Extract the host (ASCII-lowercased), path and query after the first ``://``. All are empty without ``://``."""
    host, path, query = (
        F.regexp_extract(sanitize_text(url), _PARTS, group) for group in (1, 2, 3)
    )
    return F.translate(host, _CAPITALS, _CAPITALS.lower()), path, query


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct lowercase alphabetic tokens in a URL, each prefixed with its URL component."""

    def tokenize_component(name: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(*map(tokenize_component, ("host", "path", "query"), parse_url(url)))
    )


def mine_block_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.9,
    max_basket: int = 12,
) -> DataFrame:
    """Mine block rules from all rows of ``url`` and boolean ``blocked``.

    Returns ``tokens`` (rarest first), ``confidence`` and ``support``. The blocked URLs a rule matches must number at
    least ``min_count``, and make up at least ``min_support`` of all URLs and ``min_confidence`` of the rule's matches.
    Host-only rules are exempt from ``min_support``, since labels on other hosts do not weaken the evidence against a
    given host. Supersets of other rules are pruned.

    FP-growth can generate 2 ** n itemsets from n tokens, so baskets are first reduced losslessly: single-token rules
    are handled separately, and tokens that always co-occur are merged. Baskets that still exceed ``max_basket``
    tokens are mined with a level-wise search instead. This limit does not affect the result.

    URLs are deduplicated, and count as blocked if any duplicate is. Null labels are ignored, and input with no labels
    produces no rules.
    """
    urls = materialize(
        labelled.filter(F.isnotnull("blocked"))
        .groupBy(sanitize_text("url").alias("url"))
        .agg(F.bool_or("blocked").alias("blocked"))
    )
    num_urls = max(urls.count(), 1)
    support_threshold = max(min_count, min_support * num_urls)
    items = urls.select(
        F.xxhash64("url").alias("basket"),
        "blocked",
        F.explode(tokenize_url("url")).alias("token"),
    )
    is_host_token = F.col("token").startswith("host:")
    has_support = F.col("support") >= support_threshold
    frequent_tokens = materialize(
        items.groupBy("token")
        .agg(
            *named(
                seen=F.count("*"),
                support=F.count_if("blocked"),
                company=multiset_hash("basket"),
            )
        )
        .filter(has_support | (is_host_token & (F.col("support") >= min_count)))
        .withColumn("confidence", F.col("support") / F.col("seen"))
    )
    # A minimal multi-token rule cannot contain a token that is already a rule or that occurs in every URL.
    is_rule = F.col("confidence") >= min_confidence
    rules = frequent_tokens.filter(is_rule).select(
        F.array("token").alias("tokens"), "confidence", "support"
    )
    candidate_tokens = frequent_tokens.filter(~is_rule & (F.col("seen") < num_urls))
    mine_rules = partial(
        _mine_multi_token_rules,
        items,
        min_confidence=min_confidence,
        max_basket=max_basket,
    )
    rules = rules.union(
        mine_rules(candidate_tokens.filter(has_support), support_threshold)
    )
    if support_threshold > min_count:
        rules = rules.union(
            mine_rules(candidate_tokens.filter(is_host_token), min_count).filter(
                ~has_support
            )
        )
    return materialize(rules.withColumn("support", F.col("support") / num_urls))


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    *,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``mined_rule``, and ``verdict`` to ``pages``.

    The longest matching site rule takes precedence, with ties broken by list order. If none matches, a URL is blocked
    when it contains all tokens of a mined rule, and allowed otherwise. If several mined rules match, the highest by
    confidence, then support, then token sort order is reported. A null URL, or one without ``://``, has an empty host
    and path, matches no rule and is allowed.
    """
    host, path, _ = parse_url(url_column)
    parsed = _apply_matching_rules(
        pages,
        tokenize_url(url_column),
        mined_rules,
        lambda matches: {
            "host": host,
            "path": path,
            "mined_rule": F.array_join(F.array_max(matches)["tokens"], " "),
        },
    )
    default_name = F.lit(None).cast("string")
    default_verdict = F.when(F.isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    site_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(str(rule)))
    ]
    decision = F.coalesce(
        *site_matches,
        F.struct(default_name.alias("name"), default_verdict.alias("verdict")),
    )
    return parsed.withColumns(
        {"rule": decision["name"], "verdict": decision["verdict"]}
    )


def _mine_multi_token_rules(
    items: DataFrame,
    tokens: DataFrame,
    needed: float,
    *,
    min_confidence: float,
    max_basket: int,
) -> DataFrame:
    """Mine minimal rules over ``tokens``. Tokens that always co-occur are merged for mining and expanded afterwards."""
    group_aggs = named(
        token=F.min("token"), alike=F.sort_array(F.collect_list("token"))
    )
    token_groups = materialize(tokens.groupBy("company", "seen").agg(*group_aggs))
    baskets = materialize(
        lookup_join(items, token_groups, "token", "left_semi")
        .groupBy("basket", "blocked")
        .agg(F.collect_list("token").alias("items"))
        .withColumn("is_long", F.size("items") > max_basket)
    )
    mined_rules = _run_fp_growth(baskets.filter("NOT is_long"), needed, min_confidence)
    if not (long_baskets := baskets.filter("is_long")).isEmpty():
        rules_by_level = _rules_in_long_baskets(baskets, needed, min_confidence)
        mined_rules = reduce(
            DataFrame.unionByName,
            rules_by_level,
            _filter_unmatched_rules(materialize(mined_rules), long_baskets),
        )
    rules = materialize(
        mined_rules.select(
            F.col("tokens").alias("rule"),
            "confidence",
            "support",
            F.explode("tokens").alias("token"),
        )
        .join(token_groups, "token")
        .groupBy("rule", "confidence", "support")
        .agg(
            F.sort_array(F.collect_list(F.struct("seen", "token", "alike"))).alias(
                "rarest_first"
            )
        )
        .select(
            *named(tokens="rarest_first.token", choices="rarest_first.alike"),
            "confidence",
            "support",
        )
    )
    subset_counts = _apply_matching_rules(
        rules, F.col("tokens"), rules, lambda matches: {"contained": F.size(matches)}
    )

    def extend_prefixes(prefixes: Column, choices: Column) -> Column:
        return F.flatten(
            F.transform(
                prefixes,
                lambda prefix: F.transform(
                    choices, lambda token: F.array_append(prefix, token)
                ),
            )
        )

    expanded = F.aggregate(
        "choices", F.array(F.array()).cast("array<array<string>>"), extend_prefixes
    )
    return subset_counts.filter("contained = 1").select(
        F.explode(expanded).alias("tokens"), "confidence", "support"
    )


def _run_fp_growth(
    baskets: DataFrame, needed: float, min_confidence: float
) -> DataFrame:
    """Mine rules from only these baskets with FP-growth. ``support`` is an absolute count of blocked baskets."""
    items_with_label = F.when(
        F.col("blocked"), F.array_append("items", BLOCK)
    ).otherwise(F.col("items"))
    num_baskets = max(baskets.count(), 1)
    fp_growth = FPGrowth(
        minSupport=min(max(needed - 1e-6, 0) / num_baskets, 1.0),
        minConfidence=min_confidence,
    )
    return (
        fp_growth.fit(baskets.select(items_with_label.alias("items")))
        .associationRules.filter(F.array_contains("consequent", BLOCK))
        .select(
            F.col("antecedent").alias("tokens"),
            "confidence",
            F.round(F.col("support") * num_baskets).alias("support"),
        )
        .filter(F.col("support") >= needed)
    )


def _filter_unmatched_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Keep rules that match none of ``baskets``, since excluding those baskets does not affect their counts."""
    matched = _apply_matching_rules(
        baskets, F.col("items"), rules, lambda matches: {"fitting": matches["tokens"]}
    )
    return rules.join(
        matched.select(F.explode("fitting").alias("tokens")).distinct(),
        "tokens",
        "left_anti",
    )


def _rules_in_long_baskets(
    baskets: DataFrame, needed: float, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield rules matching at least one long basket in order of itemset size, with counts taken over all baskets.

    An itemset is extended only if it is frequent, is not already a rule, and is a generator: removing any token would
    match more baskets (Bastide et al., 2000). Supersets of any other itemset would be pruned anyway.
    """
    singletons = F.explode(F.transform("items", lambda token: F.array(token)))
    itemsets = baskets.select(
        "basket", "blocked", "is_long", singletons.alias("tokens")
    )
    frontier = None
    prefix = F.slice("tokens", 1, F.size("tokens") - 1)
    last_token = F.element_at("tokens", -1)
    while True:
        counts = (
            itemsets.groupBy("tokens")
            .agg(
                F.count("*").alias("seen"),
                F.count_if("blocked").alias("support"),
                F.max("is_long").alias("in_long"),
            )
            .filter(F.col("in_long") & (F.col("support") >= needed))
            .withColumn("confidence", F.col("support") / F.col("seen"))
        )
        counts = materialize(
            counts if frontier is None else _prune_redundant_itemsets(counts, frontier)
        )
        is_rule = F.col("confidence") >= min_confidence
        yield counts.filter(is_rule).select("tokens", "confidence", "support")
        if (frontier := counts.filter(~is_rule)).isEmpty():
            return
        itemsets = materialize(
            itemsets.join(frontier, "tokens", "left_semi").withColumn("stem", prefix)
        )
        itemsets = (
            itemsets.join(
                itemsets.select("basket", "stem", last_token.alias("added")),
                ["basket", "stem"],
            )
            .filter(last_token < F.col("added"))
            .select(
                "basket",
                "blocked",
                "is_long",
                F.array_append("tokens", F.col("added")).alias("tokens"),
            )
        )


def _prune_redundant_itemsets(
    counts: DataFrame, previous_level: DataFrame
) -> DataFrame:
    """Keep itemsets whose immediate subsets are all in ``previous_level`` with a strictly higher ``seen`` count."""
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    subset_counts = previous_level.select(
        F.col("tokens").alias("part"), F.col("seen").alias("part_seen")
    )
    return (
        lookup_join(
            counts.withColumn("part", F.explode(subsets)),
            subset_counts,
            "part",
            "inner",
        )
        .filter(F.col("part_seen") > F.col("seen"))
        .groupBy(counts.columns)
        .count()
        .filter(F.col("count") == F.size("tokens"))
        .drop("count")
    )


def _apply_matching_rules(
    rows: DataFrame,
    basket: Column,
    rules: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns ``derive_columns`` builds from the rules whose tokens are all in each row's ``basket``."""
    index = rules.select(
        F.get("tokens", 0).alias("token"),
        F.struct("confidence", "support", "tokens").alias("rule"),
    )
    probes = rows.select(basket.alias("basket")).withColumn("key", F.xxhash64("basket"))
    index_hits = lookup_join(
        probes.select("key", F.explode("basket").alias("token")),
        index,
        "token",
        "inner",
    )
    candidates = materialize(
        index_hits.groupBy("key").agg(F.collect_set("rule").alias("rules"))
    )

    def get_matching_rules(entry: Column) -> Column:
        def filter_by_tokens(tokens: Column) -> Column:
            return F.filter(
                entry["rules"],
                lambda rule: F.size(F.array_except(rule["tokens"], tokens)) == 0,
            )

        return F.when(entry.isNotNull(), let(basket, filter_by_tokens))

    return with_lookup_columns(
        rows,
        F.xxhash64(basket),
        candidates,
        lambda entry: derive_columns(get_matching_rules(entry)),
    )
