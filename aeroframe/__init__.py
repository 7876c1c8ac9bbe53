"""Flight-delay analytics and prediction on Spark.

The package trains a four-class arrival-delay classifier on flight history,
enriches and scores prediction requests in batch or with Structured
Streaming through one shared feature path, keeps a replay-safe response store
keyed by request id, and answers report queries over flights, airlines,
airplanes and delays.

Layout:

* ``functions`` - column expressions (route, calendar, delay classes, request
  coercion, JSON encoding).
* ``sources`` - table readers and writers: history, distances, request
  messages, the response store and message sinks.
* ``operators`` - DataFrame-to-DataFrame table operators (profiles, lookups,
  paging, reports).
* ``plans`` - the model (vocabularies, features, forest, bundle) and the
  query jobs that read whole tables from a folder.
* ``streaming`` - the request-scoring and response streams.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
