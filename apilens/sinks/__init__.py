"""Stores the reports and the city dimension are written to."""
