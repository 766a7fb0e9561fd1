"""Market-surveillance analytics on Spark.

Sub-packages: ``sources`` (table scans, landed-response decoding, sinks),
``functions`` (time helpers and fixed code maps), ``operators`` (cleaning,
joins, indicators, monitoring, quality, sketches, anomaly model), ``plans``
(queries and jobs over a data folder) and ``streaming`` (continuous ingest,
upserts and alerts).
"""
