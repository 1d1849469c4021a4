"""quotelens: word statistics over attributed quotes, on Apache Spark.

Subpackages: ``functions`` (column expressions), ``operators``
(DataFrame to DataFrame operators), ``sources`` (folder scans and the
report sink), ``plans`` (jobs and dataset queries) and ``streaming``
(incremental counts).
"""

__version__ = "0.1.0"
