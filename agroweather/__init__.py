"""Spark-native farm weather analytics.

The package turns downloaded point documents, a streamed observation feed and
daily wide exports into a cleaned daily panel, derives rolling and agronomic
features, labels planting and irrigation days by rule, trains and calibrates
classifiers with Spark MLlib, and reports recommendations per site.

Sub-packages:

* ``sources``   -- table readers with declared schemas, document parsing, sinks
* ``functions`` -- column expressions (dates, numbers, agronomic indices)
* ``operators`` -- ``DataFrame -> DataFrame`` transforms
* ``plans``     -- complete jobs that read tables from a folder and return results
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
