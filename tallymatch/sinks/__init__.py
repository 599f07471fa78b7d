"""Writers: CSV folders, the three result folders of a run, fixed-width reports."""

from tallymatch.sinks.csv_sink import read_csv_folder, sink_csv, sink_results
from tallymatch.sinks.fixed_width import fixed_width_lines, sink_fixed_width

__all__ = ["fixed_width_lines", "read_csv_folder", "sink_csv", "sink_fixed_width", "sink_results"]
