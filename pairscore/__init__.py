"""pairscore: search-relevance scoring for query-product pairs on Apache Spark.

The package turns judged and unjudged query-product pairs plus product
catalogue text into twelve similarity and term-match features, trains and
compares Spark MLlib regressors on them, and writes batch or streaming
predictions.  Everything is expressed with DataFrame operations so that
Catalyst plans the work and it scales with the cluster.

Sub-packages:

* ``sources``   -- typed readers for the four input tables and the prediction sinks
* ``functions`` -- column expressions: tokenizing, stop words, stemming, hashing,
  grade parsing, similarity and term containment
* ``operators`` -- DataFrame-to-DataFrame building blocks (cleaning, enrichment,
  TF-IDF, features, models, data-quality reports, approximate summaries)
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming jobs over the query feed
"""

NUM_BUCKETS = 20000
"""Width of the hashed term space (number of TF buckets per field)."""

SEED = 42
"""Seed used for every split and every model fit."""
