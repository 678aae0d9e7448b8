"""Test data builder for small source tables. All names and tax ids are synthetic."""

from itertools import count

import pyarrow.parquet as pq

from closebook.sources.schemas import SCHEMAS
from tests.support import make_arrow_table

APPROVED, UNMATCHED, PAID, SHOUTED, INDENTED, WAITING, ACCENTED, PAYING, REJECTED = (
    range(9)
)
RUNNING, CLOSED = 20, 21

STATUSES = {
    APPROVED: ("EstadoPago Aprobado ", "Aprobado"),
    UNMATCHED: ("EstadoPago PorAsociar ", "Por asociar"),
    PAID: ("EstadoPago Pagado", "Pagado"),
    SHOUTED: ("ESTADOPAGO PAGADO  ", "Pagado"),
    INDENTED: (" EstadoPago Pagado", "Pagado"),
    WAITING: ("EstadoPago Espera Aprobacion ", "En espera"),
    ACCENTED: ("EstadoPago Espera Aprobación", "En espera"),
    PAYING: ("En Proceso de Pago", "En proceso"),
    REJECTED: ("EstadoPago Rechazado", "Rechazado"),
    RUNNING: ("Subcontrato Vigente", "Vigente"),
    CLOSED: ("Subcontrato Cerrado", "Cerrado"),
}


class ExtractsBuilder:
    """Builds extracts seeded with statuses, project P1 (company 0201), a unit, buyer and origin."""

    def __init__(self, folder):
        self._folders = (folder / str(number) for number in count())
        self.rows = {table: [] for table in SCHEMAS}
        for status_id, (label, name) in STATUSES.items():
            self.add(
                "statuses", status_id=status_id, status_label=label, status_name=name
            )
        self.project(1, "P1")
        self.add("org_units", org_id=100, tax_id="B1", legal_name="Buyer One S.A.")
        self.add("contract_origins", origin_id=1, vendor_name="Vendor One")

    def add(self, table, **values):
        self.rows[table].append(values)

    def project(self, org_id, code, company_id="0201", project_status=1):
        self.add("org_units", org_id=org_id, project_code=code)
        values = {"company_id": company_id, "project_status": project_status}
        self.add("projects", project_code=code, project_name=f"Site {code}", **values)

    def subcontract(self, number, **overrides):
        """Add an active subcontract for P1 with 10 retained, 4 returned and an FX rate of 3."""
        defaults = {
            "subcontract_id": number,
            "contract_no": f"SC-{number}",
            "origin_id": 1,
            "org_id": 1,
            "buyer_tax_id": "B1",
            "vendor_tax_id": "V1",
            "status_id": RUNNING,
            "retained_net": 10,
            "returned_net": 4,
            "fx_rate": 3,
        }
        self.add("subcontracts", **defaults | overrides)

    def statement(
        self,
        number,
        issued_at="2020-01-02",
        centers=("05150",),
        without=(),
        **overrides,
    ):
        """Add a statement and its related rows, skipping the tables in `without`.

        By default, the statement has an amount of 100 and accrues in 201912.
        """
        statement = {
            "statement_id": number,
            "statement_no": f"EP-{number}",
            "subcontract_id": 1,
            "status_id": APPROVED,
            "invoice_id": number,
            "created_at": "2019-12-10",
            "amount": 100,
            "fx_rate": 1,
            "with_vat": 1,
            "recorded_at": "2019-12-10",
        } | overrides
        line = {"statement_id": number, "line_id": 1}
        invoice = {
            "invoice_id": number,
            "folio": f"0201-{number}",
            "recorded_at": issued_at,
        }
        rows_by_table = {
            "statements": [statement],
            "statement_lines": [line],
            "line_allocations": [
                line | {"cost_center": c, "allocated_amount": 1} for c in centers
            ],
            "status_history": [
                {"statement_id": number, "status_id": statement["status_id"]}
            ],
            "invoices": [invoice | {"issued_at": issued_at}],
            "ap_documents": [
                {"company_id": "0201", "ref_no": str(number), "doc_type": "D"}
            ],
        }
        for table, rows in rows_by_table.items():
            if table not in without:
                self.rows[table] += rows

    def booking(self, cost_item, posting_period="201912", period="201912", **overrides):
        key = {"company_id": "0201", "project_code": "P1", "cost_item": cost_item}
        periods = {"posting_period": posting_period, "period": period}
        self.add("ledger", **key | periods | {"booked_cost": 1} | overrides)

    def write(self):
        """Write the current tables as Parquet to a new directory and return its path."""
        folder = next(self._folders)
        folder.mkdir(parents=True)
        for table, rows in self.rows.items():
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[table]), folder / f"{table}.parquet"
            )
        return str(folder)


def add_worked_example(builder):
    """Add two subcontracts, eight statements and four ledger rows identified by costs 1 to 4."""
    builder.subcontract(1)
    builder.subcontract(2, retained_net=5, returned_net=5)
    centers = ("05150", "05151", "05154", None)
    builder.statement(1, created_at="2019-12-31 23:59:59", fx_rate=2, centers=centers)
    builder.add("status_history", statement_id=1, status_id=APPROVED)
    builder.add(
        "ap_documents",
        company_id="0201",
        ref_no="1",
        doc_type="D",
        posting_period="202002",
    )
    builder.statement(2, "2020-02-01", status_id=PAID, amount=200)
    builder.statement(3, "2019-11-30", amount=50)
    builder.statement(4, "2019-12-20", amount=60)
    builder.statement(5, status_id=UNMATCHED, amount=70, invoice_id=None)
    builder.statement(
        6, status_id=WAITING, created_at="2020-01-31 23:59:59", invoice_id=None
    )
    builder.statement(7, created_at="2020-02-01", invoice_id=None)
    builder.statement(8, subcontract_id=2, with_vat=0)
    builder.booking("05150", booked_cost=1)
    builder.booking("05151", period="202001", booked_cost=2)
    builder.booking("05152", booked_cost=3)
    builder.booking("05150", "202002", "202002", booked_cost=4)
    return builder
