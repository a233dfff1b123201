"""Readers and writers for broker-shaped records and the ledger's tables."""

from eurotally.sources.tables import read_table, read_records, read_record_stream

__all__ = ["read_table", "read_records", "read_record_stream"]
