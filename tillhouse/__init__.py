"""A medallion-architecture retail lakehouse built on plain PySpark and Parquet.

Subpackages, in dependency order:

* ``functions``: column expressions for money, dates, names and text.
* ``sources``: CSV files, Parquet datasets and scratch space.
* ``operators``: DataFrame building blocks such as upserts, surrogate keys and skew-safe joins.
* ``tables``: Parquet-backed tables with exactly-once appends and upserts.
* ``streaming``: streaming queries that update persisted tables with all available data, then stop.
* ``plans``: the bronze, silver and gold layers and the analyses on top of them.
* ``jobs``: ready-to-run entry points that take a SparkSession and a folder of Parquet tables.
"""

__version__ = "0.1.0"
