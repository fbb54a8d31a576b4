"""wicketline: ball-by-ball cricket analytics on Spark.

The package turns landed match documents and a delivery store into clean
fact tables, point-in-time player, team and venue features, MLlib models
for match outcome, batter runs and early dismissal, and batch and streaming
scoring of planned and live matches.

Layout:

- ``functions``: column expressions (format flags, date parsing, ratios,
  exponential form, name similarity, score projection).
- ``sources``: declared schemas, table readers, archive readers and the
  versioned storage used for published tables and job stages.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``ml``: feature lists, splits, stacked MLlib models and scoring.
- ``plans``: whole jobs taking ``(spark, source_dir)``.
- ``streaming``: Structured Streaming jobs over landed scoreboard polls.
"""

__version__ = "0.1.0"
