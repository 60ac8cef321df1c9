"""Readers and parsers for raw logs, CSV exports, saved feed responses and stored feed tables."""
