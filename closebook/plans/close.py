"""End-to-end month-end close job."""

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from hashlib import sha256

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import code
from closebook.functions.money import sum_converted
from closebook.params import DEFAULTS, CloseParams
from closebook.reports import accrual_detail, ledger_retentions
from closebook.reports.accruals import select_distinct_amounts
from closebook.reports.ledger import attach_accruals
from closebook.reports.rules import retention_balance
from closebook.sources.bundles import OutputBundle
from closebook.sources.extracts import Source, open_extracts
from closebook.sources.scratch import new_scratch_path


def month_end_close(
    spark: SparkSession,
    source: Source,
    params: CloseParams = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Write the accrual detail and the two ledger reports, and return their control totals.

    Parameters and source schemas are validated before anything is written. The three reports are
    published atomically, and replace a previous run only if it used the same settings.
    """
    params = params.closing_month_only()
    tables = open_extracts(spark, source)
    tables.check()

    bundle = open_close_bundle(
        spark, target or new_scratch_path(spark, "close"), params
    )

    def write_accruals() -> None:
        detail = bundle.write("accrual_detail", accrual_detail(spark, tables, params))
        ledger_accruals = attach_accruals(
            tables.ledger, select_distinct_amounts(detail), params.period
        )
        bundle.write("ledger_accruals", ledger_accruals)

    def write_retentions() -> None:
        bundle.write("ledger_retentions", ledger_retentions(spark, tables, params))

    _run_concurrently(spark, write_accruals, write_retentions)
    bundle.publish()
    return compute_control_totals(bundle, params)


def open_close_bundle(
    spark: SparkSession, target: str, params: CloseParams = DEFAULTS
) -> OutputBundle:
    """Open a close's report bundle under `target`, keyed by period, cutoff, companies and rules."""
    rules_json = json.dumps(
        [params.accrual_rules, params.retention_rules], sort_keys=True
    )
    rules_hash = sha256(rules_json.encode()).hexdigest()[:12]
    return OutputBundle(spark, f"{target}/{params.period}_{params.cutoff}_{rules_hash}")


def compute_control_totals(
    bundle: OutputBundle, params: CloseParams = DEFAULTS
) -> DataFrame:
    """Return the row count and total amount for each saved report and company.

    These are checksums, not balances: amounts repeated in the reports are counted each time.
    """
    amount_exprs = {
        "accrual_detail": F.col("converted_amount"),
        "ledger_accruals": F.col("accrual_amount"),
        "ledger_retentions": retention_balance(),
    }
    report_dfs = [
        bundle.read(report).select(F.lit(report), code("company_id"), F.lit(1), amount)
        for report, amount in amount_exprs.items()
    ]
    zero_rows = [
        F.struct(F.lit(report), F.lit(company), F.lit(0), F.lit(0))
        for report in amount_exprs
        for company in params.companies
    ]
    spine = bundle.spark.range(1, numPartitions=1).select(F.inline(F.array(*zero_rows)))
    return (
        reduce(DataFrame.union, [*report_dfs, spine])
        .toDF("report", "company_id", "rows", "amount")
        .groupBy("report", "company_id")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_converted("amount").alias("amount_total"),
        )
    )


def _run_concurrently(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run independent steps concurrently to make use of otherwise idle executors."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]:
            future.result()
