"""marquee: train kid-safe models on a show catalog and score show requests on Spark.

The package turns a keyed show catalog into model features and rule-based labels,
tunes and saves regression models, enriches a stream of requested show ids from the
catalog, scores it with the saved stages and model, and keeps the results in a keyed
table that can be read back and queried with SQL. Everything runs on Spark's
DataFrame, MLlib and Structured Streaming APIs.

Subpackages:

* ``sources``    declared-schema readers for tables, request streams, text files and
                 stored key/field score records.
* ``functions``  column expressions: rating rules, key-hash buckets, number parsing.
* ``operators``  DataFrame-to-DataFrame operators: change-feed merges, request
                 hygiene, profiles, keyed tables and score-record audits.
* ``features``   the feature stages (vocabularies, rule stages, encoders).
* ``training``   regression tuning, classification and clustering.
* ``streaming``  the scoring stream and its sinks.
* ``plans``      end-to-end jobs, each a function of ``(spark, data_dir)``.
"""

__all__ = ["session"]
