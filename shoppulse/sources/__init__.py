"""Readers for the shop's raw inputs, in batch and as streams, always with a declared schema."""

from shoppulse.sources.tables import (
    TABLE_SCHEMAS,
    read_stream_input,
    read_stream_table,
    read_table,
    table_path,
)
