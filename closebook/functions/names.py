"""Helpers for column names that come from the data, such as a ledger's extra columns."""

from collections.abc import Iterable


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote names so that Spark treats them literally, even if they contain dots or backticks."""
    return ["`" + name.replace("`", "``") + "`" for name in names]
