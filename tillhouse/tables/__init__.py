"""Tables stored as plain Parquet in numbered directories, optionally registered in the catalog.

Every write goes to a new directory that is committed atomically. A rerun skips the write if its version or
load ID already exists, which is sufficient for exactly-once loading.
"""

from tillhouse.tables.appended import AppendedTable
from tillhouse.tables.keyed import KeyedTable
from tillhouse.tables.partitioned import PartitionedTable

__all__ = ["AppendedTable", "KeyedTable", "PartitionedTable"]
