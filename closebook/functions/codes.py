"""Expressions for normalizing and comparing codes, labels and folios.

The source databases pad text with trailing spaces and ignore that padding in comparisons. Spark
does not, so every comparison goes through one of these expressions. Building an expression takes
several JVM calls, so those that every report uses are cached.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def code(name: str) -> Column:
    """Trim trailing spaces from column `name`, preserving case and leading zeros."""
    return F.rtrim(name).alias(name)


def code_in(name: str, codes: Iterable[str]) -> Column:
    """Check whether column `name` is in `codes`, ignoring padding. Null input returns null."""
    return F.rtrim(name).isin([value.rstrip(" ") for value in codes])


def label_in(name: str, labels: Iterable[str]) -> Column:
    """Check whether column `name` is in `labels`, ignoring case and padding but not accents."""
    return F.lower(F.rtrim(name)).isin([label.rstrip(" ").lower() for label in labels])


@cache
def payable_folio() -> Column:
    """Build a payable's procurement folio as `<company_id>-<ref_no>`.

    The parts are concatenated untrimmed, so a padded company ID produces a folio that will not
    match. The folio is null if either part is null.
    """
    return F.rtrim(F.concat("company_id", F.lit("-"), "ref_no")).alias("folio")


def normalize_folio(name: str) -> Column:
    """Remove all spaces from a folio and strip leading zeros from each of its parts."""
    return F.regexp_replace(F.replace(name, F.lit(" ")), "(^|-)0+", "$1")


def normalize_company_name(name: str) -> Column:
    """Lowercase and trim a company name, collapsing repeated spaces."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


@cache
def withholds_vat() -> Column:
    """Return 'SI' if `vat_flag` is '0' (VAT withheld), otherwise 'NO', including for null."""
    return (
        F.when(F.rtrim("vat_flag") == "0", "SI").otherwise("NO").alias("withholds_vat")
    )
