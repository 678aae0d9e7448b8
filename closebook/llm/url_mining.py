"""Mine association rules ("a URL with all these tokens is unwanted") from labelled token sets.

FP-growth finds frequent itemsets among unwanted URLs. Those with enough support and confidence over
all labelled URLs become rules, unless a subset is already a rule. By default, only support and
confidence limit rule length. Three optimizations reduce the cost without losing any rules:

- Tokens that occur in exactly the same URLs, like the words of one long path, are merged into one
  equivalence class.
- Classes that are rules by themselves, or that occur in every URL, are pruned from the baskets.
- FP-growth enumerates all frequent subsets, which is intractable for long baskets. Their itemsets
  are instead extended one token at a time, stopping as soon as they qualify as rules.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import ceil, inf
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import anti_join, skew_safe_join
from closebook.sources.scratch import materialize

_SCORED_COLUMNS = ["tokens", "anchor", "support", "total"]


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must match at least a `min_support` fraction of the unwanted URLs, and no fewer than
    `min_urls` of them. Baskets with more than `basket_tokens` classes are treated as long, which
    affects performance but not the resulting rules. `rule_tokens` optionally caps rule length.
    """

    min_support: float = 0.01
    min_urls: int = 10
    min_confidence: float = 0.85
    basket_tokens: int = 12
    rule_tokens: float = inf

    def __post_init__(self) -> None:
        if min(self.min_urls, self.basket_tokens, self.rule_tokens) < 1:
            raise ValueError("min_urls, basket_tokens and rule_tokens must be positive")

    @property
    def is_confident(self) -> Column:
        return F.col("support") / F.col("total") >= self.min_confidence


class MinedRules(NamedTuple):
    """Rules over token equivalence classes. A URL matches a class if it has any of its tokens.

    Attributes:
        rules: Each rule's class representatives (`tokens`), the rarest of them as its index key
            (`anchor`), its `support` count in unwanted URLs, and its `confidence`.
        classes: Maps each `token` in these classes to its class representative (`leader`).
    """

    rules: DataFrame
    classes: DataFrame

    def matches(self, urls: DataFrame) -> DataFrame:
        """Join each distinct `url` to every rule that its `url_tokens` satisfy."""
        return _match_rules(
            _map_tokens_to_classes(urls.select("url", "url_tokens"), self.classes),
            self.rules,
        )


def mine_rules(examples: DataFrame, config: MiningConfig) -> MinedRules:
    """Mine rules from materialized `examples`: `url` (unique hash), `unwanted` and `url_tokens`."""
    n_unwanted, n_labelled = examples.select(
        F.count_if("unwanted"), F.count("*")
    ).first()
    min_count = max(ceil(n_unwanted * config.min_support), config.min_urls)
    classes = materialize(_find_frequent_classes(examples, min_count), "url-classes")
    representatives = classes.where(F.col("token") == F.col("leader"))
    singletons = representatives.select(
        F.array("leader"), "leader", "support", "total"
    ).toDF(*_SCORED_COLUMNS)

    is_extendable = ~config.is_confident & (F.col("total") < n_labelled)
    baskets = materialize(
        _map_tokens_to_classes(examples, classes.where(is_extendable)), "url-baskets"
    )
    is_short = F.size("url_tokens") <= config.basket_tokens
    short_baskets, long_baskets = (
        baskets.where(F.col("unwanted") & condition)
        for condition in (is_short, ~is_short)
    )
    # An itemset that meets this support overall must meet it in the short or the long baskets.
    n_short = short_baskets.count()
    n_long = long_baskets.count()
    min_support = (min_count - 0.5) / max(n_short + n_long, min_count)

    scored = [singletons]
    if n_short:
        itemsets = _find_frequent_itemsets(
            short_baskets, representatives, min_support, config
        )
        scored.append(_score_candidates(itemsets, baskets, min_count))
    if n_long:
        scored += _grow_itemsets(
            singletons.where(is_extendable),
            long_baskets,
            min_support * n_long,
            baskets,
            min_count,
            config,
        )
    confident = reduce(DataFrame.union, scored).where(config.is_confident)
    rules = _remove_redundant_rules(
        materialize(confident.dropDuplicates(["tokens"]), "confident-rules")
    )
    confidence = (F.col("support") / F.col("total")).alias("confidence")
    rules = materialize(
        rules.select("tokens", "anchor", "support", confidence), "url-rules"
    )
    used_representatives = rules.select(F.explode("tokens").alias("leader")).distinct()
    return MinedRules(
        rules, classes.join(used_representatives, "leader").select("token", "leader")
    )


def _find_frequent_classes(examples: DataFrame, min_count: int) -> DataFrame:
    """Return each frequent `token`, its counts and `leader` (smallest token with the same URLs)."""
    class_keys = ["cover", "support", "total"]
    frequent = (
        examples.select("url", "unwanted", F.explode("url_tokens").alias("token"))
        .groupBy("token")
        .agg(F.bit_xor("url"), F.count_if("unwanted"), F.count("*"))
        .toDF("token", *class_keys)
        .where(F.col("support") >= min_count)
    )
    return frequent.join(
        frequent.groupBy(class_keys).agg(F.min("token").alias("leader")), class_keys
    )


def _map_tokens_to_classes(urls: DataFrame, classes: DataFrame) -> DataFrame:
    """Map each distinct URL's `url_tokens` to class representatives, dropping URLs with none."""
    exploded = urls.withColumn("token", F.explode_outer("url_tokens"))
    return (
        skew_safe_join(exploded, classes.select("token", "leader"), "token")
        .groupBy(urls.drop("url_tokens").columns)
        .agg(F.collect_set("leader").alias("url_tokens"))
    )


def _find_frequent_itemsets(
    baskets: DataFrame,
    representatives: DataFrame,
    min_support: float,
    config: MiningConfig,
) -> DataFrame:
    """Run FP-growth and return the `tokens` and `anchor` of each frequent multi-token itemset."""
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = FPGrowth(
        itemsCol="url_tokens", minSupport=min_support, numPartitions=n_partitions
    ).fit(baskets)
    itemsets = (
        model.freqItemsets.where(F.size("items").between(2, config.rule_tokens))
        .select(
            F.sort_array("items").alias("tokens"), F.explode("items").alias("leader")
        )
        .join(representatives, "leader")
        .groupBy("tokens")
        .agg(F.min(F.struct("total", "leader"))["leader"].alias("anchor"))
    )
    return materialize(itemsets, "url-candidates")


def _grow_itemsets(
    prefixes: DataFrame,
    long_baskets: DataFrame,
    min_long_count: float,
    baskets: DataFrame,
    min_count: int,
    config: MiningConfig,
) -> Iterator[DataFrame]:
    """Yield scored itemsets found in at least `min_long_count` long baskets, level by level.

    Uses Apriori-style pruning: an itemset is kept only if each subset with one token removed is not
    a rule and matches more URLs. Otherwise every rule containing it would contain a shorter rule.
    """
    extensions = F.filter(
        "url_tokens", lambda token: token > F.element_at("tokens", -1)
    )
    leave_one_out = F.transform("longer", lambda token: F.array_remove("longer", token))
    for size in count(2):
        if size > config.rule_tokens or prefixes.isEmpty():
            return
        subsets = (
            _match_rules(long_baskets, prefixes)
            .select("tokens", F.explode(extensions).alias("token"))
            .groupBy(F.array_append("tokens", F.col("token")).alias("longer"))
            .count()
            .where(F.col("count") >= min_long_count)
            .select("longer", F.explode(leave_one_out).alias("tokens"))
        )
        candidates = (
            skew_safe_join(subsets, prefixes, "tokens")
            .groupBy(F.col("longer").alias("tokens"))
            .agg(
                F.count("*").alias("parts"),
                F.min(F.struct("total", "anchor")).alias("rarest"),
            )
            .where(F.col("parts") == size)
            .select(
                "tokens", "rarest.anchor", F.col("rarest.total").alias("stem_total")
            )
        )
        scored = _score_candidates(
            materialize(candidates, "url-candidates"), baskets, min_count
        )
        scored = materialize(
            scored.where("total < stem_total").select(_SCORED_COLUMNS), "grown-rules"
        )
        yield scored
        prefixes = scored.where(~config.is_confident)


def _score_candidates(
    candidates: DataFrame, baskets: DataFrame, min_count: int
) -> DataFrame:
    """Return the candidates with enough `support`, with their `total` of matching labelled URLs."""
    return (
        _match_rules(baskets, candidates)
        .groupBy(candidates.columns)
        .agg(F.count_if("unwanted").alias("support"), F.count("*").alias("total"))
        .where(F.col("support") >= min_count)
    )


def _remove_redundant_rules(rules: DataFrame) -> DataFrame:
    subset_matches = _match_rules(
        rules.select(F.col("tokens").alias("url_tokens")), rules
    )
    redundant = subset_matches.where(F.size("url_tokens") > F.size("tokens"))
    return anti_join(
        rules, redundant.select(F.col("url_tokens").alias("tokens")), "tokens"
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose tokens it contains. Spark broadcasts small rule indexes."""
    exploded = urls.withColumn("anchor", F.explode_outer("url_tokens"))
    has_all_tokens = F.size(F.array_except("tokens", "url_tokens")) == 0
    return skew_safe_join(exploded, rules, "anchor").where(has_all_tokens)
