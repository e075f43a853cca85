"""Readers for ledger tables and the spreadsheet export format."""
