"""clientscore: score client records for risk and match them to financial products with Spark.

Subpackages:
  sources    declared table schemas and readers (Parquet, JDBC, topic streams)
  functions  column builders: payload parsing, features, the network as expressions
  operators  DataFrame -> DataFrame steps: messages, quota, records, scoring, matching, logs
  plans      the scoring job composed from the operators
  streaming  the streaming jobs and the state they keep
  jobs       entry points taking (spark, base_dir)
"""

__version__ = "0.1.0"
