"""sentimill: text-classification analytics on Spark.

The library turns a table of labelled review text into cleaned tokens,
hashed term-frequency, TF-IDF and word-vector feature sets, tuned logistic
regression models and accuracy reports. Every step is a DataFrame operator
(or a stock MLlib stage) so that it runs the same on a laptop and on a
cluster.

Sub-packages:

* ``functions`` - Column-level helpers: text cleaning, tokens, hashing,
  score formatting.
* ``operators`` - DataFrame -> DataFrame operators: profiles, term
  statistics, features, splits, metrics, training, upserts.
* ``sources`` - table readers, CSV records rebuilt from export lines, and
  sinks for feature sets and models.
* ``plans`` - composed jobs: featurize a corpus, train and evaluate,
  compare feature sets, the end-to-end run and its audit.
* ``streaming`` - Structured Streaming versions of ingest, upsert,
  featurize, score and running counts.
* ``jobs`` - each report bound to a folder of Parquet tables, as
  ``fn(spark, data_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
