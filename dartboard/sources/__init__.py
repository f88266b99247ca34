"""Table readers, trial-id generators and table writers."""

from dartboard.sources.batches import BatchLog, record_changes, run_changes, run_state
from dartboard.sources.sinks import job_output_path, output_root, write_table
from dartboard.sources.tables import read_table, setting_row
from dartboard.sources.trials import (
    TRIALS_PER_SLICE,
    expand_slices,
    row_source,
    validate_scale,
)

__all__ = [
    "BatchLog",
    "TRIALS_PER_SLICE",
    "expand_slices",
    "job_output_path",
    "output_root",
    "read_table",
    "record_changes",
    "row_source",
    "run_changes",
    "run_state",
    "setting_row",
    "validate_scale",
    "write_table",
]
