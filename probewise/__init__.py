"""probewise: Robust Multi-array Average preprocessing of microarray scans on Apache Spark.

Subpackages: ``sources`` (tables, scan files, export files), ``operators``
(annotation, background correction, quantile normalization, median polish,
quality checks), ``functions`` (Column expressions and the polish kernel),
``plans`` (whole jobs) and ``streaming`` (ingestion of arriving files).
"""

__version__ = "0.1.0"
