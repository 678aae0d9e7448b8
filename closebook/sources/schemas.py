"""Declared schemas of the source tables.

No table has a reliable primary key: every column is nullable, rows may be duplicated, and the same
ID may appear with conflicting values.
"""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
FLAG = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(19, 4)
RATE = DecimalType(12, 6)
# Kinds of schema violation for a table or file, most severe first.
FAULT_KINDS = UNREADABLE, MISSING_COLUMN, WRONG_TYPE = (
    "unreadable",
    "missing_column",
    "wrong_type",
)


class SchemaError(ValueError):
    """A source table is missing or unreadable, or has a missing column or type mismatch."""


class SchemaFault(NamedTuple):
    """A single violation of a table's declared schema."""

    table: str
    kind: str
    column: str | None = None
    stored_type: str | None = None

    def __str__(self) -> str:
        if self.kind == UNREADABLE:
            return f"{self.table} cannot be read"
        if self.kind == MISSING_COLUMN:
            return f"{self.table}.{self.column} is missing"
        expected_type = SCHEMAS[self.table][self.column].dataType.simpleString()
        return f"{self.table}.{self.column} is {self.stored_type}, not {expected_type}"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


PROCUREMENT_SCHEMAS = {
    "statements": build_schema(
        statement_id=ID,
        statement_no=TEXT,
        subcontract_id=ID,
        status_id=ID,
        invoice_id=ID,
        created_at=TIME,
        approved_at=TIME,
        amount=MONEY,
        fx_rate=RATE,
        with_vat=FLAG,
        recorded_at=TIME,
    ),
    "statement_lines": build_schema(statement_id=ID, line_id=ID, description=TEXT),
    "line_allocations": build_schema(
        statement_id=ID, line_id=ID, cost_center=TEXT, allocated_amount=MONEY
    ),
    "status_history": build_schema(statement_id=ID, status_id=ID, changed_at=TIME),
    "invoices": build_schema(
        invoice_id=ID, folio=TEXT, issued_at=TIME, recorded_at=TIME
    ),
    "subcontracts": build_schema(
        subcontract_id=ID,
        contract_no=TEXT,
        contract_name=TEXT,
        contract_seq=TEXT,
        origin_id=ID,
        org_id=ID,
        buyer_tax_id=TEXT,
        vendor_tax_id=TEXT,
        status_id=ID,
        vat_flag=TEXT,
        retained_net=MONEY,
        returned_net=MONEY,
        fx_rate=RATE,
    ),
    "contract_origins": build_schema(origin_id=ID, vendor_name=TEXT),
    "org_units": build_schema(
        org_id=ID, project_code=TEXT, tax_id=TEXT, legal_name=TEXT, parent_org_id=ID
    ),
    "statuses": build_schema(status_id=ID, status_label=TEXT, status_name=TEXT),
    "retention_movements": build_schema(
        movement_id=ID,
        subcontract_id=ID,
        moved_at=TIME,
        withheld=MONEY,
        returned=MONEY,
        recorded_at=TIME,
    ),
}

ACCOUNTING_SCHEMAS = {
    "projects": build_schema(
        project_code=TEXT, project_name=TEXT, company_id=TEXT, project_status=FLAG
    ),
    "ap_documents": build_schema(
        company_id=TEXT,
        ref_no=TEXT,
        doc_type=TEXT,
        posting_period=TEXT,
        doc_amount=MONEY,
    ),
    "ledger": build_schema(
        company_id=TEXT,
        project_code=TEXT,
        cost_item=TEXT,
        posting_period=TEXT,
        period=TEXT,
        booked_cost=MONEY,
    ),
}

SCHEMAS = PROCUREMENT_SCHEMAS | ACCOUNTING_SCHEMAS
# Tables required in every source. Not all sources track dated retention movements.
CLOSE_TABLES = tuple(table for table in SCHEMAS if table != "retention_movements")
ACCRUAL_TABLES = tuple(table for table in CLOSE_TABLES if table != "ledger")


def find_schema_faults(table: str, actual_schema: StructType) -> list[SchemaFault]:
    """Validate `actual_schema` for `table` and return the violations in declared column order.

    Column order, column name casing and extra columns are ignored.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    faults = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            faults.append(SchemaFault(table, MISSING_COLUMN, field.name))
        elif actual_types[field.name] != field.dataType:
            faults.append(
                SchemaFault(
                    table,
                    WRONG_TYPE,
                    field.name,
                    actual_types[field.name].simpleString(),
                )
            )
    return faults
