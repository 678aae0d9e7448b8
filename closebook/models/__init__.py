"""Predictive models that support the period close.

Each job trains on historical data and scores later records, so its output also serves as a
backtest.
"""

from closebook.models.cost_centers import cost_center_suggestions
from closebook.models.cost_forecast import project_cost_forecast
from closebook.models.invoice_lag import invoice_lag_estimate, late_invoice_risk
from closebook.models.segments import vendor_segments

__all__ = [
    "cost_center_suggestions",
    "invoice_lag_estimate",
    "late_invoice_risk",
    "project_cost_forecast",
    "vendor_segments",
]
