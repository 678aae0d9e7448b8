"""Diff two full extracts and identify the statements that the close must reprocess.

Statements and invoices record when they were entered. Payables, lines, allocations and the status
history have neither entry timestamps nor keys, so change detection needs a full-row comparison.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import code, payable_folio
from closebook.operators.joins import lookup_join, semi_join, skew_safe_left_join
from closebook.operators.multisets import COUNT_DELTA_COLUMN, diff_rows, apply_row_diff
from closebook.operators.pruning import BloomFilter
from closebook.params import DEFAULTS, CloseParams
from closebook.reports.accruals import ELIGIBLE_COLUMNS, build_accrual_rows
from closebook.sources.bundles import OutputBundle
from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.scratch import materialize, new_scratch_path

UNDATED_TABLES = (
    "ap_documents",
    "statement_lines",
    "line_allocations",
    "status_history",
)
_COUNT_COLUMNS = ("added_rows", "removed_rows")


def compare_extracts(
    spark: SparkSession, old: Source, new: Source, target: str | None = None
) -> DataFrame:
    """Write the added and removed rows of each undated table, and count them by statement.

    The comparison is null-safe, uses the stored values, and counts every duplicate. An updated row
    counts as one removed and one added. The four tables' changes are published atomically; see
    `read_saved_changes`.
    """
    old, new = open_extracts(spark, old), open_extracts(spark, new)
    old.check(*UNDATED_TABLES)
    new.check(*UNDATED_TABLES, "invoices", "statements")
    bundle = OutputBundle(spark, target or new_scratch_path(spark, "extract-changes"))
    changes = {
        table: bundle.write(
            table, diff_rows(old[table], new[table], _diff_bucket(table))
        )
        for table in UNDATED_TABLES
    }
    bundle.publish()
    return count_changes_by_statement(changes, new)


def read_saved_changes(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the distinct changed rows of each table. `added_copies` is negative for removed rows."""
    bundle = OutputBundle(spark, target)
    return {table: bundle.read(table) for table in UNDATED_TABLES}


def apply_changes(spark: SparkSession, old: Source, target: str) -> Extracts:
    """Return the `old` extract with the changes saved at `target` applied to its undated tables."""
    old, changes = open_extracts(spark, old), read_saved_changes(spark, target)
    return old.replace(
        **{t: apply_row_diff(old[t], changes[t]) for t in UNDATED_TABLES}
    )


def find_restated_accruals(
    spark: SparkSession,
    old: Source,
    new: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Return the accruals added or withdrawn by changes to the undated tables.

    Rows are those of `eligible_allocations`, with a `change` of "added" or "withdrawn". Statements,
    invoices and contracts always come from the new extract. Accruals are recomputed only for the
    statements reported by `compare_extracts`, which saves its changes at `target`.
    """
    old, new = open_extracts(spark, old), open_extracts(spark, new)
    affected = compare_extracts(spark, old, new, target)
    statements = materialize(
        semi_join(new.statements, affected, "statement_id"), "revisited"
    )
    after = new.replace(statements=statements)
    before = after.replace(**{table: old[table] for table in UNDATED_TABLES})
    added, withdrawn = (
        build_accrual_rows(tables, params, ELIGIBLE_COLUMNS).withColumn(
            "change", F.lit(change)
        )
        for tables, change in ((after, "added"), (before, "withdrawn"))
    )
    return (
        added.union(withdrawn)
        .groupBy(*ELIGIBLE_COLUMNS)
        .agg(F.when(F.count("*") == 1, F.min("change")).alias("change"))
        .where(F.col("change").isNotNull())
    )


def count_changes_by_statement(
    changes: Mapping[str, DataFrame], new: Extracts
) -> DataFrame:
    """Count `added_rows` and `removed_rows` per `table_name` and `statement_id`.

    A payable of any type is counted once for each statement whose invoice matches its folio. Rows
    that resolve to no statement are counted under a null `statement_id`.
    """
    table_counts = []
    for table, df in changes.items():
        added, removed = (
            F.greatest(sign * F.col(COUNT_DELTA_COLUMN), F.lit(0)) for sign in (1, -1)
        )
        df = df.withColumns(dict(zip(_COUNT_COLUMNS, (added, removed))))
        if table == "ap_documents":
            by_folio = _sum_change_counts(df, payable_folio())
            df = skew_safe_left_join(
                by_folio, _find_statements_by_folio(by_folio, new), "folio"
            )
        table_counts.append(
            _sum_change_counts(df, "statement_id").select(
                F.lit(table).alias("table_name"), "*"
            )
        )
    return reduce(DataFrame.union, table_counts)


def _find_statements_by_folio(folios: DataFrame, tables: Extracts) -> DataFrame:
    """Return the distinct (`folio`, `statement_id`) pairs for `folios`.

    Bloom filter false positives may add a few other folios.
    """
    invoices = tables.invoices.select("invoice_id", code("folio"))
    invoices = BloomFilter(folios, "folio").sift(invoices)
    statements = BloomFilter(invoices, "invoice_id").sift(tables.statements)
    pairs = lookup_join(invoices.distinct(), statements, "invoice_id", ["statement_id"])
    return pairs.select("folio", "statement_id").distinct()


def _sum_change_counts(df: DataFrame, group_key: Column | str) -> DataFrame:
    return df.groupBy(group_key).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _diff_bucket(table: str) -> Column:
    """Return a bucket key for rows entered around the same time: 100 documents or 64 statements."""
    if table == "ap_documents":
        return F.xxhash64("company_id", F.left("ref_no", F.length("ref_no") - 2))
    return F.shiftright("statement_id", 6)
