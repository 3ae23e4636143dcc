"""Sources and sinks: declared schemas, table readers, result writers and
the cleaning loaders that turn raw exports into trusted tables."""

from quarry.sources.schemas import SCHEMAS
from quarry.sources.tables import read_table, table_path
from quarry.sources.sinks import merge_by_key, report_dict, results_root, save_result

__all__ = ["SCHEMAS", "read_table", "table_path", "save_result", "merge_by_key",
           "report_dict", "results_root"]
