"""Ingestion of delivered text files into the store and into typed tables."""
