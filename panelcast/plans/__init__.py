"""Compositions of operators into the weekly build, the report and request bundles."""
