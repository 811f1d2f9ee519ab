"""Readers: landing tables, CSV exports, settings files and JDBC tables."""
