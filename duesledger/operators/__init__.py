"""Settlement operators: pure ``DataFrame -> DataFrame`` functions."""
