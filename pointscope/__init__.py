"""pointscope: clustering and outlier detection for large tables of numeric readings.

The package is a set of DataFrame-in, DataFrame-out functions built on Spark SQL and
MLlib. ``functions`` holds column expressions, ``sources`` reads and writes tables and CSV,
``operators`` holds the scaling, clustering, linkage, outlier and profile operators,
``plans`` composes them into jobs over a folder of tables, and ``streaming`` runs the
incremental forms of those jobs with Structured Streaming.
"""

__version__ = "0.1.0"
