"""wardstar: a Spark-native clinical encounter warehouse.

The package loads the normalized hospital extracts (patients, providers,
encounters, codes, links and billing), builds a star schema from them, keeps
it current with slowly changing dimensions and incremental fact loads, checks
its quality, and answers the warehouse's business questions over both the
normalized and the star form.

Layout:

* ``sources``    typed readers, CSV ingest, atomic warehouse publishing
* ``functions``  column helpers: calendar parts, ages, surrogate keys, as-of
                 lookups, connected components, text normalization
* ``operators``  dimensions, fact and bridges, readmission logic, incremental
                 maintenance and data-quality checks
* ``plans``      the reports and jobs built from the operators
* ``streaming``  Structured Streaming versions of the continuous jobs

Every operator takes DataFrames and returns DataFrames; nothing is collected
to the driver except bounded metadata (quantile boundaries, bucket counts).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
