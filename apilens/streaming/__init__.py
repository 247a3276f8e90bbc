"""Structured Streaming forms of the reports and the geo enrichment."""
