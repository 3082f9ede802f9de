"""Login-security analytics on Apache Spark.

The package is layered, and each layer builds on the previous ones:

- ``functions``: column expressions.
- ``operators``: reusable DataFrame transformations that handle skewed keys.
- ``sources``: Parquet, text, CSV and JDBC I/O, and the table store.
- ``plans`` and ``models``: detection rules and reports, as DataFrame transformations.
- ``workflows`` and ``streaming``: batch and streaming updates to a store.
- ``jobs``: ready-to-run entry points over a directory of tables.
"""

__version__ = "0.1.0"
