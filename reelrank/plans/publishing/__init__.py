"""Publish rankings as files for downstream systems."""
