"""CSV ingestion of statement extracts and CSV export of reports."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.money import converted
from closebook.functions.periods import period_of, try_parse_timestamp
from closebook.sources.quarantine import QuarantineOutput
from closebook.sources.schemas import ID, MONEY, RATE, TEXT, build_schema
from closebook.sources.versions import VersionLog

# Spreadsheet-compatible CSV: quotes are escaped by doubling; backslashes and spaces are literal.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

STATEMENT_FIELDS = (
    "statement_id",
    "statement_no",
    "created_at",
    "approved_at",
    "amount",
    "fx_rate",
)


def export_csv(df: DataFrame, target: str, partition_cols: Sequence[str]) -> str:
    """Publish `df` as the current CSV export at `target` and return its data directory.

    The output is partitioned by `partition_cols`, whose values must not be empty strings.
    Nulls are written as unquoted empty fields and empty strings as a pair of quotes.
    """
    log = VersionLog(df.sparkSession, target)
    folder = log.new_data_folder()
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    writer.options(**CSV_OPTIONS, lineSep="\n").csv(f"{log.root}/{folder}")
    log.publish({"schema": df.schema.jsonValue(), "folders": [folder]})
    return f"{log.root}/{folder}"


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """Read the current CSV export at `target`, preserving the exported schema and values."""
    log = VersionLog(spark, target)
    if not log.entry:
        raise FileNotFoundError(f"nothing has been exported to {target}")
    schema = StructType.fromJson(log.entry["schema"])
    # Spark reads empty strings as null unless nullValue is overridden. A random sentinel matches
    # nothing in the data, so only unquoted empty fields are read as null.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, lineSep="\n", nullValue=uuid4().hex
    )
    return reader.csv(f"{log.root}/{log.folders[0]}").select(schema.names)


def load_statement_text(
    spark: SparkSession, input_dir: str, target: str, multiline: bool = True
) -> QuarantineOutput:
    """Parse the statement CSV files in `input_dir` and write typed rows to `target`.

    Records that fail to parse are quarantined with their `problem` and `original_text`. With
    `multiline`, fields may span lines, so each file is read by a single task. Without it, every
    line is a record, and Spark can split large files across tasks.
    """
    schema = build_schema(**dict.fromkeys((*STATEMENT_FIELDS, "misshapen"), TEXT))
    reader = (
        spark.read.schema(schema)
        .options(
            **CSV_OPTIONS, enforceSchema="false", columnNameOfCorruptRecord="misshapen"
        )
        .option("multiLine", multiline)
    )
    output = QuarantineOutput(spark, target)
    output.save(
        _parse_statements(reader.csv(input_dir)),
        faulty=F.col("problem").isNotNull(),
        evidence=["problem", "original_text"],
    )
    return output


def parse_date(col_name: str) -> Column:
    """Parse a year/month/day string column as a date, returning null for invalid values."""
    return try_parse_timestamp(col_name).cast("date")


def _parse_statements(raw_df: DataFrame) -> DataFrame:
    parsed_cols = {
        "statement_id": F.col("statement_id").try_cast(ID),
        "created_at": parse_date("created_at"),
        "approved_at": parse_date("approved_at"),
        "amount": F.col("amount").try_cast(MONEY),
        "fx_rate": F.col("fx_rate").try_cast(RATE),
    }
    parse_failed = {
        name: F.col(f"text.{name}").isNotNull() & F.col(name).isNull()
        for name in parsed_cols
    }
    error_code = (
        F.when(
            F.col("misshapen").isNotNull() | parse_failed["statement_id"], "bad_record"
        )
        .when(parse_failed["created_at"] | parse_failed["approved_at"], "bad_date")
        .when(parse_failed["amount"] | parse_failed["fx_rate"], "bad_amount")
    )
    derived_cols = {
        "created_date": F.col("created_at"),
        "approved_date": F.col("approved_at"),
        "created_period": period_of("created_at"),
        "converted_amount": converted("amount"),
    }
    is_valid = F.col("problem").isNull()
    original_text = F.coalesce("misshapen", F.to_csv("text", CSV_OPTIONS))
    return (
        raw_df.withColumns(parsed_cols | {"text": F.struct(*STATEMENT_FIELDS)})
        .withColumn("problem", error_code)
        .select(
            "statement_id",
            "statement_no",
            *[
                F.when(is_valid, expr).alias(name)
                for name, expr in derived_cols.items()
            ],
            "problem",
            F.when(~is_valid, original_text).alias("original_text"),
        )
    )
