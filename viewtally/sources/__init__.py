"""Input table readers and result storage."""

from viewtally.sources.inputs import read_hand_kept, read_stream, read_table
from viewtally.sources.scratch import materialize
from viewtally.sources.stored import Mark, StoredTable, days_in
from viewtally.sources.warehouse import Warehouse

__all__ = [
    "Mark",
    "StoredTable",
    "Warehouse",
    "days_in",
    "materialize",
    "read_hand_kept",
    "read_stream",
    "read_table",
]
