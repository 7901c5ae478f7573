"""Spark-native analytics for weather-station readings and labelled feature vectors.

The package is organised by what each layer does:

* ``sources``   - reading tables and delimited text files, writing reports.
* ``functions`` - column expressions (calendar keys, distances, kernels, parsing).
* ``operators`` - DataFrame-in, DataFrame-out jobs (aggregations, joins, learning).
* ``plans``     - named jobs over a folder of tables, with their parameters fixed.
* ``streaming`` - Structured Streaming versions of the curation and monitoring jobs.
"""

__all__ = ["session"]
