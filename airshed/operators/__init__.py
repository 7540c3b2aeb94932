"""Transformations of DataFrames and per-city series. This package performs no file I/O."""
