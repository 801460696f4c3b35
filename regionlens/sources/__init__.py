"""Readers for the landed tables and raw files, and writers for outputs."""
