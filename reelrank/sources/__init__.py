"""Readers for source tables, delimited files and directory listings."""
