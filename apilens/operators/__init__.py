"""Report operators: pure ``DataFrame -> DataFrame`` functions."""
