"""tessera: PySpark jobs for tariff-code taxonomies, customer feedback folding,
ranked code search, per-seat subscription billing and media usage logs.

Every job is a DataFrame plan: Spark's optimizer chooses joins, pushes filters
into Parquet scans and prunes columns; nothing is gathered on the Spark driver.
"""

__version__ = "0.1.0"
