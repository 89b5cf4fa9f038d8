"""Readers for the ledger tables and statement files, and the landing sinks."""
