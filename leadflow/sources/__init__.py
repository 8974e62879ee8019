"""Sources and sinks: table and CSV readers, the versioned table store, CSV export, JDBC."""

from leadflow.sources.files import (
    read_export_csv, read_funnel_leads, read_monthly_targets, read_targets_csv, table_path,
)
from leadflow.sources.warehouse import TableStore, conform, declared_violations

__all__ = [
    "TableStore", "conform", "declared_violations", "read_export_csv", "read_funnel_leads",
    "read_monthly_targets", "read_targets_csv", "table_path",
]
