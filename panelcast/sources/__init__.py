"""Typed scans of the base tables, scratch space and decoders of landed API responses."""
