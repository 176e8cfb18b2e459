"""Readers for tables and raw files, and writers for results."""
