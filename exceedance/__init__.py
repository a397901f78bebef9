"""Spark-native engine for forecasting extreme PM2.5 events in hourly station series.

The package is organised as:

- ``sources``   readers and writers: raw observations, archives, manifests, stores.
- ``operators`` DataFrame -> DataFrame building blocks (features, splits, metrics,
                kernels, models, comparisons, selection).
- ``functions`` reusable column expressions.
- ``plans``     end-to-end jobs that read the tables under a root folder.
- ``streaming`` Structured Streaming versions of the ingest and city counts.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
