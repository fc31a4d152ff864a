"""Logical plans of the sales jobs: DataFrames in, DataFrames out.

Modules: ``sales`` (landing lines to kept sales), ``users`` (current user
documents), ``weather`` (saved lookups to a per-coordinate snapshot),
``enrich`` (sales with profile and weather), ``model`` (normalized
tables), ``reports`` and ``analytics`` (aggregates), ``warehouse``
(versioned tables and their load rules), ``export`` (file outputs) and
``pipeline`` (the end-to-end load run).
"""
