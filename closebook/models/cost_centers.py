"""Cost centre classification for statement lines.

The model is a decision list (Yarowsky, "Decision lists for lexical ambiguity resolution", 1994).
A line's features (the `cue` column) are its description words and its subcontract. Each feature
maps to its most frequent cost centre, and a new line is classified by its most reliable feature.
A line with several descriptions uses all of them, in both training and prediction.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import code
from closebook.functions.periods import first_day, on_or_after
from closebook.operators.joins import mark_matches, skew_safe_join
from closebook.params import DEFAULTS, CloseParams
from closebook.reports.rules import LINE_KEY
from closebook.sources.extracts import Extracts, Source, open_extracts

# Smoothing pseudo-count of misses per feature, so rare features don't look reliable by chance.
_PRIOR_MISSES = 2


@dataclass(frozen=True)
class CostCenterModel:
    """A decision list mapping each feature (`cue`) to a `suggested_center` and `reliability`."""

    cues: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame, allocations: DataFrame) -> "CostCenterModel":
        """Fit the model on `lines` and their `allocations` to non-null cost centres."""
        # Add one row per line with a null cost centre, used to count total lines per feature.
        labels = allocations.groupingSets(
            [(*LINE_KEY, "cost_center"), LINE_KEY], *LINE_KEY, "cost_center"
        ).count()
        # Descriptions are heavily duplicated, so aggregate before tokenizing them.
        grouping_sets = [
            ("description", "cost_center"),
            ("subcontract_id", "cost_center"),
        ]
        line_counts = (
            lines.join(labels, list(LINE_KEY))
            .groupingSets(grouping_sets, "description", "subcontract_id", "cost_center")
            .agg(
                F.count("*").alias("lines"),
                (F.grouping("description") == 0).alias("is_text"),
            )
        )
        features = F.when(F.col("is_text"), _text_features()).otherwise(
            _subcontract_features()
        )
        best = F.max(
            F.when(F.col("cost_center").isNotNull(), F.struct("lines", "cost_center"))
        )
        return cls(
            line_counts.select(F.explode(features).alias("cue"), "cost_center", "lines")
            .groupBy("cue", "cost_center")
            .agg(F.sum("lines").alias("lines"))
            .groupBy("cue")
            .agg(
                best["cost_center"].alias("suggested_center"),
                (best["lines"] / (F.max("lines") + _PRIOR_MISSES)).alias("reliability"),
            )
        )

    def suggest(self, lines: DataFrame) -> DataFrame:
        """Predict one `suggested_center` per line; null only if the model is empty."""
        features = F.concat(_text_features(), _subcontract_features())
        line_features = lines.select(*LINE_KEY, F.explode(features).alias("cue"))
        best = F.max(F.struct("reliability", "suggested_center"))
        return (
            skew_safe_join(line_features, self.cues, "cue", "left")
            .groupBy(*LINE_KEY)
            .agg(best["suggested_center"].alias("suggested_center"))
        )


def cost_center_suggestions(
    spark: SparkSession, source: Source, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Suggest a cost centre for each line from the closing month on, training on earlier lines.

    Work on an unallocated line is never accrued. Use the `is_allocated` lines to measure accuracy.
    """
    tables = open_extracts(spark, source)
    lines = get_dated_lines(tables)
    allocations = tables.line_allocations.select(
        *LINE_KEY, code("cost_center")
    ).dropna()
    is_new = on_or_after("created_at", first_day(params.period))
    suggestions = CostCenterModel.fit(lines.where(~is_new), allocations).suggest(
        lines.where(is_new)
    )
    return mark_matches(suggestions, allocations, LINE_KEY, "is_allocated").select(
        *LINE_KEY, "is_allocated", "suggested_center"
    )


def get_dated_lines(tables: Extracts) -> DataFrame:
    """Return lines deduplicated by line key and lowercased description.

    Each row includes its statement's minimum `created_at` and `subcontract_id`.
    """
    statements = (
        tables.statements.where(F.col("created_at").isNotNull())
        .groupBy("statement_id")
        .agg(*[F.min(name).alias(name) for name in ("created_at", "subcontract_id")])
    )
    lines = (
        tables.statement_lines.where(F.col("line_id").isNotNull())
        .select(*LINE_KEY, F.lower("description").alias("description"))
        .distinct()
    )
    return skew_safe_join(lines, statements, "statement_id")


def _text_features() -> Column:
    """Return the distinct description words, plus an empty-string feature shared by all lines."""
    words = F.regexp_extract_all(
        F.coalesce("description", F.lit("")), F.lit(r"\p{L}+"), 0
    )
    return F.array_union(words, F.array(F.lit("")))


def _subcontract_features() -> Column:
    return F.array(F.col("subcontract_id").cast("string"))
