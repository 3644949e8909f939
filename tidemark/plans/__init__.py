"""Data pipelines, with one package per subject area.

Each package contains DataFrame transformation modules. ``jobs`` handles reads and writes,
``queries`` exposes every result as a function of ``(spark, data_dir)``, and ``sql`` provides
equivalent plain SQL implementations for cross-checking.
"""
