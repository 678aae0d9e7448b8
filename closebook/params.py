"""Month-end close parameters, validated on construction."""

from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Any

from closebook.functions.periods import first_day, last_day, period_range, shift_period

# Status labels of statements whose work is accepted and therefore accrues.
ACCRUAL_STATUSES = (
    "EstadoPago Aprobado",
    "EstadoPago PorAsociar",
    "EstadoPago Asociado Factura",
    "EstadoPago Pagado",
)
# Status label of statements awaiting approval.
AWAITING_APPROVAL = "EstadoPago Espera Aprobacion"
# Status labels of statements that make a month count towards their subcontract's retention.
RETENTION_STATUSES = (*ACCRUAL_STATUSES, AWAITING_APPROVAL, "En Proceso de Pago")
# Status label of closed subcontracts.
CLOSED_SUBCONTRACT = "Subcontrato Cerrado"


@dataclass(frozen=True)
class CloseParams:
    """The scope of a close. An invalid value raises ValueError before any data is accessed.

    Attributes:
        period: The month being closed.
        period_from: First month of the window in which accrued statements were created.
        period_to: Last month of that window.
        cutoff: Last day, inclusive, on which a statement counts towards retentions.
        companies: Codes of the reporting companies.
        accrual_statuses: Labels of the statement statuses that accrue.
        retention_statuses: Labels of the statement statuses that count towards retentions.
        ap_doc_type: Type of the accounts-payable documents that post an invoice.
        excluded_cost_centers: Cost centres excluded from accruals.
        with_vat: The VAT flag that an accrued statement must have.
        legal_name: If set, accrue only purchases by the company with this legal name.
        ap_posting_period: If set, accrue only invoices with a payable posted in this month.
        invoiced_from: If set, accrue only invoices issued on or after this day.
        project_status: If set, report retentions only for projects in this status.
    """

    period: str = "201912"
    period_from: str = "201801"
    period_to: str = "202002"
    cutoff: date = date(2020, 1, 31)
    companies: tuple[str, ...] = ("0201", "0202", "0206")
    accrual_statuses: tuple[str, ...] = ACCRUAL_STATUSES
    retention_statuses: tuple[str, ...] = RETENTION_STATUSES
    ap_doc_type: str = "D"
    excluded_cost_centers: tuple[str, ...] = ("05154",)
    with_vat: int = 1
    legal_name: str | None = None
    ap_posting_period: str | None = None
    invoiced_from: date | None = None
    project_status: int | None = None

    def __post_init__(self) -> None:
        first_day(self.period)
        if first_day(self.period_from) > first_day(self.period_to):
            raise ValueError(
                f"period_from {self.period_from} is after period_to {self.period_to}"
            )
        _validate_date("cutoff", self.cutoff)
        _validate_text("ap_doc_type", self.ap_doc_type)
        if type(self.with_vat) is not int or self.with_vat not in (0, 1):
            raise ValueError(f"with_vat must be 0 or 1; got {self.with_vat!r}")
        for name in ("companies", "accrual_statuses", "retention_statuses"):
            if not self._tidy_list(name):
                raise ValueError(f"{name} must not be empty")
        self._tidy_list("excluded_cost_centers")
        self._check_options()

    @classmethod
    def for_period(cls, period: str, **overrides: Any) -> "CloseParams":
        """Build the parameters for `period`, using the same date offsets as the defaults.

        Unless set in `overrides`, the cutoff is the end of the following month, and the window
        runs from 23 months before the period to 2 months after it.
        """
        default_dates = {
            "period_from": shift_period(period, -23),
            "period_to": shift_period(period, 2),
            "cutoff": last_day(shift_period(period, 1)),
        }
        return cls(period=period, **default_dates | overrides)

    @property
    def closing_day(self) -> date:
        """The last day of the month being closed."""
        return last_day(self.period)

    @property
    def window(self) -> list[str]:
        """All months in the creation window."""
        return period_range(self.period_from, self.period_to)

    @property
    def window_end(self) -> date:
        """The last day of the creation window."""
        return last_day(self.period_to)

    @property
    def accrual_rules(self) -> dict[str, object]:
        """The JSON-serializable settings that determine the accruals of a given month."""
        return {
            "companies": sorted(self.companies),
            "accrual_statuses": sorted(self.accrual_statuses),
            "ap_doc_type": self.ap_doc_type,
            "excluded_cost_centers": sorted(self.excluded_cost_centers),
            "with_vat": self.with_vat,
            "legal_name": self.legal_name,
            "ap_posting_period": self.ap_posting_period,
            "invoiced_from": self.invoiced_from and self.invoiced_from.isoformat(),
        }

    @property
    def retention_rules(self) -> dict[str, object]:
        """The JSON-serializable settings that determine the open retentions at a given cutoff."""
        return {
            "companies": sorted(self.companies),
            "retention_statuses": sorted(self.retention_statuses),
            "project_status": self.project_status,
        }

    def closing_month_only(self) -> "CloseParams":
        """Return a copy with the creation window narrowed to the month being closed."""
        if not self.period_from <= self.period <= self.period_to:
            raise ValueError(
                f"period {self.period} lies outside the creation window "
                f"{self.period_from} to {self.period_to}, so nothing could accrue in it"
            )
        return replace(self, period_from=self.period, period_to=self.period)

    def _tidy_list(self, name: str) -> tuple[str, ...]:
        """Validate a list of strings and store it as a right-trimmed, deduplicated tuple."""
        values = getattr(self, name)
        if not isinstance(values, list | tuple):
            raise ValueError(f"{name} must be a list of texts; got {values!r}")
        for value in values:
            _validate_text(name, value)
        normalized = tuple(dict.fromkeys(value.rstrip(" ") for value in values))
        object.__setattr__(self, name, normalized)
        return normalized

    def _check_options(self) -> None:
        if self.legal_name is not None:
            _validate_text("legal_name", self.legal_name)
        if self.ap_posting_period is not None:
            first_day(self.ap_posting_period)
        if self.invoiced_from is not None:
            _validate_date("invoiced_from", self.invoiced_from)
        if self.project_status is not None and type(self.project_status) is not int:
            raise ValueError(
                f"project_status must be an integer; got {self.project_status!r}"
            )


def _validate_text(name: str, value: object) -> None:
    if not isinstance(value, str) or not value.strip():
        raise ValueError(f"{name} takes text that is not blank; got {value!r}")


def _validate_date(name: str, value: object) -> None:
    if not isinstance(value, date) or isinstance(value, datetime):
        raise ValueError(f"{name} must be a date without a time; got {value!r}")


DEFAULTS = CloseParams()
