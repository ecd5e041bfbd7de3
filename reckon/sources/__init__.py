"""Reading the five tables and publishing results."""

from reckon.sources.tables import Inputs, Source, read_inputs, read_table
from reckon.sources.sinks import append_table, publish, work_dir

__all__ = ["Inputs", "Source", "read_inputs", "read_table", "append_table", "publish", "work_dir"]
