"""Declared schemas of feeds, staging, operational and warehouse tables.

Loads bind fields by position to these schemas and never infer types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, DT, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Header lines of the delivered CSV files, in field order.
MATCH_CSV_HEADER = ["Date", "HomeTeam", "Result", "AwayTeam"]
PLAYER_CSV_HEADER = ["Team", "JerseyNo", "Player", "Position", "Appearances", "Substitutions",
                     "Goals", "Penalties", "YellowCards", "RedCards"]
STANDINGS_CSV_HEADER = ["Pos", "Team", "Pld", "W", "D", "L", "GF", "GA", "GD", "Pts"]

# Result files: every field is read as text so that validation can quarantine bad lines.
MATCH_CSV = _schema(("match_date", S), ("home_team", S), ("result", S), ("away_team", S))

# Files that collect the lines of many result files, each with its file's name, its place there and its arrival.
COLLECTED_MATCH_CSV = _schema(("line_file", S), ("line_number", I), ("loaded_at", T.TimestampType()), *((f.name, S) for f in MATCH_CSV.fields))

# Player statistics files: four integer counts after Position, two decimal card counts.
PLAYER_CSV = _schema(("team", S), ("jersey_no", I), ("player", S), ("position", S),
                     ("appearances", I), ("substitutions", I), ("goals", I), ("penalties", I),
                     ("yellow_cards", D), ("red_cards", D))

STANDINGS_CSV = _schema(("pos", S), ("team", S), ("played", I), ("won", I), ("drawn", I), ("lost", I),
                        ("goals_for", I), ("goals_against", I), ("goal_diff", I), ("points", I))

# Operational tables (insert-only targets of the daily ingest).
MATCH_RESULTS = _schema(("match_date", DT), ("home_team", S), ("result", S), ("away_team", S),
                        ("delivery_day", DT))
PLAYER_STATS = _schema(*[(f.name, f.dataType) for f in PLAYER_CSV.fields], ("loaded_on", DT))
POINTS_TABLE = _schema(*[(f.name, f.dataType) for f in STANDINGS_CSV.fields], ("loaded_on", DT))

# Operational player stats with 64-bit totals.
PLAYER_STATS_WIDE = _schema(("team", S), ("jersey_no", I), ("player", S), ("position", S),
                            ("appearances", L), ("substitutions", L), ("goals", L), ("penalties", L),
                            ("yellow_cards", D), ("red_cards", D), ("loaded_on", DT))

# Warehouse tables.
STADIUM_DIM = _schema(("stadium_id", L), ("stadium_name", S))
TEAM_DIM = _schema(("team_id", L), ("team_name", S), ("stadium_id", L))
POS_DIM = _schema(("pos_id", I), ("pos_name", S))
DATE_DIM = _schema(("date_id", DT), ("year", I), ("month", I), ("day", I))
PLAYER_DIM = _schema(("player_id", L), ("version", I), ("player_name", S), ("prev_team_id", L),
                     ("curr_team_id", L), ("prev_pos_id", I), ("curr_pos_id", I), ("valid_from", DT),
                     ("valid_to", DT), ("is_current", B))
PLAYER_FACT = _schema(("player_id", L), ("team_id", L), ("pos_id", I), ("appearances", L), ("goals", L),
                      ("goals_per_appearance", T.DecimalType(10, 4)), ("penalties", L),
                      ("penalties_ratio", T.DecimalType(10, 4)))
MATCH_FACT = _schema(("match_id", L), ("home_team_id", L), ("away_team_id", L), ("date_id", DT),
                     ("stadium_id", L), ("home_goals_scored", I), ("away_goals_scored", I), ("result", S))

PLAYER_DIM_COLUMNS = [f.name for f in PLAYER_DIM.fields]
MATCH_FACT_COLUMNS = [f.name for f in MATCH_FACT.fields]
PLAYER_FACT_COLUMNS = [f.name for f in PLAYER_FACT.fields]
