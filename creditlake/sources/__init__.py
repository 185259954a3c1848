"""Readers and writers: loan tables, CSV text lines and Parquet layers."""

from creditlake.sources.csv_text import parse_lines, read_csv_files
from creditlake.sources.storage import job_dir, output_root, path_exists, read_layer, sink, write_layer
from creditlake.sources.tables import intake_lines, load_table, loan_records, loan_scores

__all__ = [
    "intake_lines",
    "job_dir",
    "load_table",
    "loan_records",
    "loan_scores",
    "output_root",
    "parse_lines",
    "path_exists",
    "read_csv_files",
    "read_layer",
    "sink",
    "write_layer",
]
