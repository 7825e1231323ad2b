"""kappaflow: ordinal relevance scoring of paper records on Apache Spark.

The package turns raw, repeated and partly broken paper exports into clean
tables, builds text, category and embedding features, cross-fits base
models, stacks them, calibrates continuous scores into labels 1..5 and
evaluates everything with quadratic weighted kappa (QWK).

Layout:

* ``sources``   -- declared-schema readers, deduplication of exports, writers.
* ``functions`` -- column expressions (text cleaning, rules, thresholds).
* ``operators`` -- DataFrame -> DataFrame building blocks (ranks, folds,
  encodings, TF-IDF, linear models, neighbours, calibration, metrics).
* ``plans``     -- the named jobs a data team runs, each ``(spark, data_dir)``.
* ``streaming`` -- incremental upserts of exports with Structured Streaming.
"""

__version__ = "0.1.0"
