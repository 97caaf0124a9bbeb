"""starlens: review analytics on Spark DataFrames.

Every public function takes and returns Spark ``DataFrame`` objects (or a
``Column``) and only builds a lazy logical plan, so callers can compose them with
``DataFrame.transform`` and let Catalyst optimise the whole query.  Importing
the package starts no session.

Sub-packages:

* ``sources``   - reading the review table, the business listing (Parquet,
  JSON Lines or raw JSON text lines) and word lists; saving and reading
  named result datasets; snapshot tables that support idempotent merges.
* ``functions`` - column expressions: white-space normalisation, length,
  rating groups, valid stars, UTC calendar parts, hashing for sampling.
* ``operators`` - the analyses: data quality, rating leaderboards, length
  statistics, sampling, term frequencies, lexicon hits, current-version
  merges, per-entity activity, graph communities and learned models.
* ``plans``     - multi-step jobs: the full analysis run, the results report
  and chart-ready tables.
* ``streaming`` - the same analyses kept up to date over a stream of reviews.
"""

__version__ = "0.1.0"
