"""Load, validate and query a bank's historised data warehouse with PySpark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations, ``sources``
reads and writes tables, and ``plans`` and ``streaming`` compose them into runnable jobs.
"""

__version__ = "0.1.0"
