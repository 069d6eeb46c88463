"""Sources and sinks: table reads, the delimited listing file, landed
quote-service replies and the table store that writes, upserts and
registers tables."""

from tickerlake.sources.delimited import read_delimited
from tickerlake.sources.store import TableStore, work_root
from tickerlake.sources.tables import read_table

__all__ = ["read_delimited", "read_table", "TableStore", "work_root"]
