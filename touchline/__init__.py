"""touchline: a Spark-native dimensional warehouse for league results and player statistics.

The package loads raw delivery feeds into operational tables, builds a star schema
(stadium, team, position, date and a type-6 player dimension; player and match facts),
checks key constraints and runs star-schema reports.  Every operator is a function from
DataFrames to DataFrames built from native Spark expressions, so Catalyst plans it and
it scales with the cluster.
"""

__all__ = ["session", "schemas"]
