"""Month-end accruals and retentions for construction subcontracts, built on Spark.

Every job takes a Spark session and a source: a directory of Parquet extracts, a mapping of table
names to DataFrames, or an `Extracts` instance.
"""

from closebook.params import CloseParams
from closebook.session import build_session
from closebook.sources.extracts import Extracts
from closebook.sources.schemas import SchemaError
from closebook.sources.versioned import VersionedTable

__all__ = ["CloseParams", "Extracts", "SchemaError", "VersionedTable", "build_session"]
