"""Typed readers of the input tables and writers of the managed card tables."""
