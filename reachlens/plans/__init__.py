"""Report and maintenance jobs composed from the operators."""
