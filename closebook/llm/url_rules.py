"""URL filtering: curated site rules first, then association rules mined from labelled URLs.

All tokens of every URL are considered. URLs are matched against the mined rules through an inverted
index keyed by each rule's rarest token.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.documents import sanitize_text
from closebook.llm.url_mining import MinedRules, MiningConfig, mine_rules
from closebook.operators.joins import skew_safe_join
from closebook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"(?:[0-9]++\.){3}[0-9]++|\p{L}+|\p{N}+"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


def with_site_verdicts(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Add the URL's `host` and `path`, and the longest matching `rule` and its `verdict` (or null).

    The host follows the first "://", with ASCII letters lowercased. A null URL or one without "://"
    has an empty host and path. Ties between equally long rules go to the first one listed.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return pages.withColumns(
        {
            "host": F.translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase),
            "path": _extract_url_part(2),
        }
    ).withColumns({"rule": best_match[0], "verdict": best_match[1]})


def mine_url_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> MinedRules:
    """Mine association rules from a DataFrame with `url` and boolean `unwanted` columns.

    Duplicate and unlabelled rows are dropped. Input with no unwanted URLs produces no rules. Don't
    derive labels from the site rules: site-specific verdicts would be generalized to all sites.
    """
    urls = (
        labelled_urls.select("url", F.col("unwanted").cast("boolean"))
        .dropna()
        .distinct()
    )
    examples = urls.select(F.xxhash64("url", "unwanted"), "unwanted", url_tokens())
    return mine_rules(
        materialize(examples.toDF("url", "unwanted", "url_tokens"), "urls"), config
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: MinedRules
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` per row.

    A matching site rule takes precedence. Otherwise a URL is blocked if it contains all the tokens
    of a rule in `mined_rules`, the output of `mine_url_rules`. The highest-confidence match is
    reported, with ties going to the last in alphabetical order.

    Null and malformed URLs have no tokens and are allowed. Long URLs are not truncated. Duplicate
    rows and rows with a null id are classified individually, other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    urls = pages.select("page_id", sanitize_text("url").alias("url"))
    rule_struct = F.struct(
        "confidence", F.array_join("tokens", " ").alias("mined_rule")
    )
    best_matches = (
        mined_rules.matches(urls.withColumn("url_tokens", url_tokens()))
        .groupBy("url")
        .agg(F.max(rule_struct).alias("best"))
    )
    mined_verdict = F.when(F.col("best").isNull(), ALLOW).otherwise(BLOCK)
    return with_site_verdicts(
        skew_safe_join(urls, best_matches, "url", "left"), site_rules
    ).select(
        *[
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("verdict", mined_verdict).alias("verdict"),
        ],
        *["best.mined_rule", "best.confidence"],
    )


def url_tokens() -> Column:
    """Extract the `url`'s distinct words, numbers and IP addresses, prefixed like "host:casino"."""

    def tokenize(group_index: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(group_index)), F.lit(_TOKEN_PATTERN), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(tokenize(1, "host"), tokenize(2, "path"), tokenize(3, "query"))
    )


def _extract_url_part(group_index: int) -> Column:
    return F.regexp_extract(sanitize_text("url"), _URL_PARTS_PATTERN, group_index)
