"""Parquet sinks that replace earlier output."""

from registry_geo.sinks.parquet import new_version, publish, read_output, write_partitions, write_replacing, write_table

__all__ = ["new_version", "publish", "read_output", "write_partitions", "write_replacing", "write_table"]
