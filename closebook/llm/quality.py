"""Quality filters based on length, repetition and per-language tokenizer fertility.

Public tokenizers are trained on ordinary text, so they produce more tokens for all-caps text,
symbol runs and encoded data, use byte fallback on corrupt encodings, and emit repetitive tokens for
lists and spam. Typical values vary by language and script, so each such group gets threshold bands
around its medians.

To stop low-quality text from skewing the bands, texts with few letters are filtered by a separate
rule, duplicate texts count once, and groups too small to be reliable fall back to the bands of
larger groups.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.documents import row_key, sanitize_text
from closebook.llm.tasks import broadcast, make_text_udf
from closebook.llm.text_measures import MEASURES_SCHEMA, measure_texts
from closebook.llm.vocabularies import load_vocabulary
from closebook.operators.joins import skew_safe_join
from closebook.sources.scratch import materialize

_GROUP_KEY = ["lang", "script"]
_FERTILITY_COLUMNS = ["chars_per_token", "fallback_share", "token_entropy"]
_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds and the allowed deviation from the medians of each language and script.

    `min_letter_share` is the minimum fraction of word characters that must be letters. A language
    and script pair needs at least `min_group_texts` distinct texts to get its own bands.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_letter_share: float = 0.5
    min_group_texts: int = 8
    chars_per_token_factors: tuple[float, float] = (0.8, 1.3)
    token_entropy_factor: float = 0.945
    fallback_margin: float = 0.1


def measure_quality(
    docs: DataFrame, vocabulary: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `row` key, `lang`, text metrics, `base_failed` and original `document`.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in a repeated
    trigram. A null or missing `lang` becomes "" and is treated as a separate language.
    """
    vocab_broadcast = broadcast(docs.sparkSession, load_vocabulary(vocabulary))
    metrics_udf = make_text_udf(
        lambda texts: measure_texts(texts, vocab_broadcast.value),
        MEASURES_SCHEMA,
        _BATCH_BYTES,
    )
    lang = sanitize_text("lang") if "lang" in docs.columns else F.lit("")
    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = (
        F.col("n_repeat_words") * 100 > F.col("n_words") * rules.max_repeat_percent
    )
    return (
        docs.select(row_key(docs), lang, metrics_udf(sanitize_text()), F.struct("*"))
        .toDF("row", "lang", "measures", "document")
        .select("row", "lang", "measures.*", "document")
        .withColumn("base_failed", is_too_short | is_repetitive)
    )


def fit_fertility_bands(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit thresholds for each `lang` and `script` with enough texts that pass the other rules.

    Medians are exact to three decimals and take the lower of two middle values. They are computed
    from histograms, so each language needs only a few thousand rows regardless of its text count.
    """
    histograms = (
        metrics.where(~F.col("base_failed") & ~_has_few_letters(rules))
        .select(*_GROUP_KEY, *_FERTILITY_COLUMNS, "row.text_hash")
        .distinct()
        .unpivot(_GROUP_KEY, _FERTILITY_COLUMNS, "measure", "value")
        .groupBy(*_GROUP_KEY, "measure", F.round("value", 3).alias("value"))
        .count()
    )
    window = Window.partitionBy(*_GROUP_KEY, "measure")
    n_texts = F.sum("count").over(window)
    reaches_median = F.sum("count").over(window.orderBy("value")) * 2 >= n_texts
    median_chars, median_fallback, median_entropy = (
        F.min(F.when(F.col("measure") == name, F.col("value")))
        for name in _FERTILITY_COLUMNS
    )
    return (
        histograms.withColumn(
            "counts", reaches_median & (n_texts >= rules.min_group_texts)
        )
        .where("counts")
        .groupBy(*_GROUP_KEY)
        .agg(
            (median_chars * rules.chars_per_token_factors[0]).alias(
                "min_chars_per_token"
            ),
            (median_chars * rules.chars_per_token_factors[1]).alias(
                "max_chars_per_token"
            ),
            (median_fallback + rules.fallback_margin).alias("max_fallback_share"),
            (median_entropy * rules.token_entropy_factor).alias("min_token_entropy"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    vocabulary: str,
    rules: QualityRules = QualityRules(),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, metrics, `kept` flag and first failed rule (`rejected_by`).

    `bands` are fitted to `docs` unless provided, for example from a trusted corpus. If a text's
    language and script have no band, it falls back to the widest thresholds for its script across
    languages, then to those for its language (if known) across scripts. If neither exists, only the
    base rules and the letter share rule apply.

    A null or empty text has all-zero metrics and fails the length rule. Very long texts are not
    truncated. Thresholds are inclusive. Duplicate rows and rows with a null id are each evaluated,
    other columns are ignored, and empty input returns no rows.
    """
    return _apply_rules(
        measure_quality(docs, vocabulary, rules).drop("document"), rules, bands
    )


def drop_low_quality(
    docs: DataFrame,
    vocabulary: str,
    rules: QualityRules = QualityRules(),
    bands: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`.

    Rows are materialized with their metrics and filtered against the small bands table, so no text
    is shuffled. Null and empty texts are dropped. Each row is evaluated against its own `lang`,
    even if its id and text are duplicated. All columns are preserved regardless of name, and empty
    input returns no rows.
    """
    evaluated = _apply_rules(measure_quality(docs, vocabulary, rules), rules, bands)
    return evaluated.where("kept").select("document.*")


def _apply_rules(
    metrics: DataFrame, rules: QualityRules, bands: DataFrame | None
) -> DataFrame:
    metrics = materialize(metrics, "quality-measures")
    if bands is None:
        bands = materialize(fit_fertility_bands(metrics, rules), "fertility-bands")
    limits = materialize(
        _resolve_group_limits(metrics.select(_GROUP_KEY).distinct(), bands),
        "fertility-limits",
    )
    return (
        skew_safe_join(metrics, limits, _GROUP_KEY, "left")
        .select(
            "row.doc_id", *metrics.columns, _first_failure(rules).alias("rejected_by")
        )
        .withColumn("kept", F.col("rejected_by").isNull())
    )


def _resolve_group_limits(groups: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each group's thresholds, falling back to those of its script, then its language."""
    widest_limits = F.struct(
        *(
            F.min(name).alias(name)
            for name in ("min_chars_per_token", "min_token_entropy")
        ),
        *(
            F.max(name).alias(name)
            for name in ("max_chars_per_token", "max_fallback_share")
        ),
    )
    sources = {
        "own": (bands, _GROUP_KEY),
        "of_script": (bands, ["script"]),
        "of_language": (bands.where(F.col("lang") != ""), ["lang"]),
    }
    for name, (source_bands, join_keys) in sources.items():
        groups = groups.join(
            source_bands.groupBy(join_keys).agg(widest_limits.alias(name)),
            join_keys,
            "left",
        )
    return groups.withColumn("limits", F.coalesce(*sources)).select(
        *_GROUP_KEY, "limits.*"
    )


def _has_few_letters(rules: QualityRules) -> Column:
    return F.col("n_letters") < F.col("word_chars") * rules.min_letter_share


def _first_failure(rules: QualityRules) -> Column:
    is_in_range = F.col("chars_per_token").between(
        F.col("min_chars_per_token"), F.col("max_chars_per_token")
    )
    return (
        F.when(F.col("base_failed"), "base")
        .when(_has_few_letters(rules), "letter_share")
        .when(F.col("fallback_share") > F.col("max_fallback_share"), "fallback_share")
        .when(~is_in_range, "chars_per_token")
        .when(F.col("token_entropy") < F.col("min_token_entropy"), "token_entropy")
    )
