"""Column builders: strict dates, exact money measures, medians and counts."""
