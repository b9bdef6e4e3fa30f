"""Readers and writers: Parquet input tables, headed CSV feeds, stored tables and the submission file."""

from panelcast.sources.tables import PanelInputs, read_table, REQUIRED_COLUMNS
from panelcast.sources.store import TableStore, work_root
from panelcast.sources.csv_feed import CsvInputs, read_csv_deliveries, read_csv_feed
from panelcast.sources.sinks import write_submission

__all__ = [
    "PanelInputs",
    "read_table",
    "REQUIRED_COLUMNS",
    "TableStore",
    "work_root",
    "CsvInputs",
    "read_csv_feed",
    "read_csv_deliveries",
    "write_submission",
]
