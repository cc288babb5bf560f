"""DuckDB SQL stating what the warehouse jobs return, over the four feed tables registered as
views under their names.  Tests run each statement and compare it with the Spark job.

The SQL is written independently of the Spark plans: "first delivery" uses window minima,
the player snapshot picks each day's top row by brute force over all earlier rows, and
fact totals are summed directly over the rows each version saw.
"""

from __future__ import annotations

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Ratios rounded half up to four places; 0 for a zero denominator.
def _ratio(num: str, den: str) -> str:
    return (f"CAST(CASE WHEN {den} = 0 THEN 0 ELSE (({num}) * 20000 + ({den})) // (2 * ({den})) / 10000.0 END "
            f"AS DECIMAL(10,4))")


_MATCH_CTES = f"""
annotated AS (
  SELECT *,
    CASE WHEN match_date IS NULL OR NOT regexp_full_match(match_date, '[0-9]{{2}}-({_MONTHS})-[0-9]{{4}}')
              OR try_strptime(match_date, '%d-%b-%Y') IS NULL THEN 'bad_date'
         WHEN home_team IS NULL THEN 'no_home'
         WHEN away_team IS NULL THEN 'no_away'
         WHEN result IS NOT NULL AND NOT regexp_full_match(result, '[0-9]+:[0-9]+') THEN 'bad_result'
    END AS reason
  FROM match_feed
),
valid_lines AS (
  SELECT file_name, line_no, loaded_at, CAST(try_strptime(match_date, '%d-%b-%Y') AS DATE) AS match_date,
         home_team, result, away_team,
         CAST(strptime(regexp_extract(file_name, '_([0-9]{{8}})\\.csv$', 1), '%Y%m%d') AS DATE) AS delivery_day
  FROM annotated WHERE reason IS NULL
),
match_results AS (
  SELECT match_date, home_team, result, away_team, delivery_day
  FROM (SELECT *, min(delivery_day) OVER (PARTITION BY match_date, home_team, result, away_team) AS first_day
        FROM valid_lines) t
  WHERE result IS NULL OR delivery_day = first_day
),
points_table AS (
  SELECT pos, team, played, won, drawn, lost, goals_for, goals_against, goal_diff, points, feed_date AS loaded_on
  FROM (SELECT *, min(feed_date) OVER (PARTITION BY team) AS first_day FROM standings_feed) t
  WHERE team IS NULL OR feed_date = first_day
),
team_claims AS (
  SELECT team, CAST(TRY_CAST(trim(pos) AS INTEGER) AS BIGINT) AS id, min(loaded_on) AS first_loaded
  FROM points_table
  WHERE team IS NOT NULL AND TRY_CAST(trim(pos) AS INTEGER) IN (SELECT stadium_id FROM stadium_list)
  GROUP BY 1, 2
),
team_dim AS (
  SELECT id AS team_id, team AS team_name, id AS stadium_id
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY first_loaded, team) AS rn FROM team_claims) t
  WHERE rn = 1
),
stadium_dim AS (SELECT CAST(stadium_id AS BIGINT) AS stadium_id, stadium_name FROM stadium_list),
date_dim AS (
  SELECT DISTINCT match_date AS date_id, CAST(year(match_date) AS INTEGER) AS year,
         CAST(month(match_date) AS INTEGER) AS month, CAST(day(match_date) AS INTEGER) AS day
  FROM match_results WHERE match_date IS NOT NULL
),
resolved_matches AS (
  SELECT m.*, h.team_id AS home_team_id, a.team_id AS away_team_id, h.stadium_id
  FROM match_results m JOIN team_dim h ON m.home_team = h.team_name JOIN team_dim a ON m.away_team = a.team_name
),
match_fact AS (
  SELECT CAST(row_number() OVER (ORDER BY delivery_day, match_date, home_team_id, away_team_id, result NULLS FIRST)
              AS BIGINT) AS match_id,
         home_team_id, away_team_id, match_date AS date_id, stadium_id,
         TRY_CAST(split_part(result, ':', 1) AS INTEGER) AS home_goals_scored,
         TRY_CAST(split_part(result, ':', 2) AS INTEGER) AS away_goals_scored, result
  FROM (SELECT *, min(delivery_day) OVER (PARTITION BY home_team_id, away_team_id, match_date) AS first_day
        FROM resolved_matches) t
  WHERE delivery_day = first_day
),
sides AS (
  SELECT home_team_id AS team_id, 'home' AS side, date_id, home_goals_scored AS gf, away_goals_scored AS ga
  FROM match_fact
  UNION ALL
  SELECT away_team_id, 'away', date_id, away_goals_scored, home_goals_scored FROM match_fact
),
scored_sides AS (
  SELECT *, CASE WHEN month(date_id) >= 8 THEN year(date_id) ELSE year(date_id) - 1 END AS season
  FROM sides WHERE gf IS NOT NULL AND ga IS NOT NULL
)"""

_PLAYER_CTES = _MATCH_CTES + f""",
player_stats AS (
  SELECT team, jersey_no, player, position, appearances, substitutions, goals, penalties, yellow_cards, red_cards,
         feed_date AS loaded_on
  FROM (SELECT *, min(feed_date) OVER (PARTITION BY team, jersey_no, player) AS first_day FROM player_feed) t
  WHERE team IS NULL OR jersey_no IS NULL OR player IS NULL OR feed_date = first_day
),
pos_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY pos_name NULLS FIRST) AS INTEGER) AS pos_id, pos_name
  FROM (SELECT DISTINCT position AS pos_name FROM player_stats) t
),
named_rows AS (SELECT * FROM player_stats WHERE player IS NOT NULL),
top_rows AS (
  SELECT player_name, day, team, position, jersey_no FROM (
    SELECT d.player_name, d.day, r.team, r.position, r.jersey_no,
           row_number() OVER (PARTITION BY d.player_name, d.day ORDER BY r.appearances DESC NULLS LAST,
                              r.team NULLS LAST, r.position NULLS LAST, r.jersey_no NULLS LAST) AS rn
    FROM (SELECT DISTINCT player AS player_name, loaded_on AS day FROM named_rows) d
    JOIN named_rows r ON r.player = d.player_name AND r.loaded_on <= d.day) x
  WHERE rn = 1
),
events AS (
  SELECT e.player_name, e.day, t.team_id, p.pos_id, e.jersey_no,
         (t.team_id IS NOT NULL AND p.pos_id IS NOT NULL) AS present
  FROM top_rows e LEFT JOIN team_dim t ON e.team = t.team_name LEFT JOIN pos_dim p ON e.position = p.pos_name
),
flagged AS (
  SELECT *, lag(team_id) OVER w AS lt, lag(pos_id) OVER w AS lp
  FROM events WHERE present WINDOW w AS (PARTITION BY player_name ORDER BY day)
),
versions AS (
  SELECT player_name, day AS valid_from, team_id AS curr_team_id, pos_id AS curr_pos_id,
         row_number() OVER (PARTITION BY player_name ORDER BY day) AS version
  FROM flagged WHERE lt IS NULL OR lt <> team_id OR lp <> pos_id
),
ids AS (
  SELECT player_name, CAST(row_number() OVER (ORDER BY valid_from, player_name) AS BIGINT) AS player_id
  FROM versions WHERE version = 1
),
player_dim AS (
  SELECT i.player_id, CAST(v.version AS INTEGER) AS version, v.player_name,
         lag(curr_team_id) OVER w AS prev_team_id, curr_team_id,
         CAST(lag(curr_pos_id) OVER w AS INTEGER) AS prev_pos_id, CAST(curr_pos_id AS INTEGER) AS curr_pos_id,
         valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
  FROM versions v JOIN ids i USING (player_name)
  WINDOW w AS (PARTITION BY v.player_name ORDER BY v.version)
),
version_ends AS (
  SELECT player_id, curr_team_id AS team_id, curr_pos_id AS pos_id, player_name,
         coalesce(valid_to, DATE '9999-12-31') AS t,
         row_number() OVER (PARTITION BY player_id, curr_team_id, curr_pos_id
                            ORDER BY coalesce(valid_to, DATE '9999-12-31') DESC) AS rn
  FROM player_dim
),
fact_totals AS (
  SELECT k.player_id, k.team_id, k.pos_id, CAST(sum(s.appearances) AS BIGINT) AS appearances,
         CAST(sum(s.goals) AS BIGINT) AS goals, CAST(sum(s.penalties) AS BIGINT) AS penalties
  FROM version_ends k JOIN named_rows s ON s.player = k.player_name AND s.loaded_on < k.t
  WHERE k.rn = 1 GROUP BY 1, 2, 3
),
player_fact AS (
  SELECT player_id, team_id, pos_id, appearances, goals, {_ratio('goals', 'appearances')} AS goals_per_appearance,
         penalties, {_ratio('penalties', 'goals')} AS penalties_ratio
  FROM fact_totals
),
current_players AS (
  SELECT f.*, d.player_name FROM player_fact f
  JOIN player_dim d ON d.is_current AND d.player_id = f.player_id AND d.curr_team_id = f.team_id
                   AND d.curr_pos_id = f.pos_id
)"""


def _q(ctes: str, body: str, more: str = "") -> str:
    """A statement over the shared CTEs, with optional extra CTEs after them."""
    extra = f",\n{more.strip()}" if more else ""
    return f"WITH {ctes.strip()}{extra}\n{body.strip()}\n"


MATCH_FEED_VALIDATION_SQL = _q(_MATCH_CTES, "SELECT file_name, line_no, reason FROM annotated WHERE reason IS NOT NULL")

SCORE_PARSE_SQL = _q(_MATCH_CTES, """
SELECT file_name, line_no, TRY_CAST(split_part(result, ':', 1) AS INTEGER) AS home_goals,
       TRY_CAST(split_part(result, ':', 2) AS INTEGER) AS away_goals FROM valid_lines""")

STAGING_LATEST_DAY_SQL = """
SELECT file_name, line_no, match_date, home_team, result, away_team FROM match_feed
WHERE regexp_extract(file_name, '_([0-9]{8})\\.csv$', 1) =
      (SELECT max(regexp_extract(file_name, '_([0-9]{8})\\.csv$', 1)) FROM match_feed)
"""

RETYPED_STANDINGS_SQL = """
SELECT feed_date, pos, TRY_CAST(trim(pos) AS INTEGER) AS pos_num, team, played, won, drawn, lost, goals_for,
       goals_against, goal_diff, points FROM standings_feed
"""

CONFORMED_PLAYER_STATS_SQL = """
SELECT team, jersey_no, player, position, CAST(appearances AS BIGINT) AS appearances,
       CAST(substitutions AS BIGINT) AS substitutions, CAST(goals AS BIGINT) AS goals,
       CAST(penalties AS BIGINT) AS penalties, yellow_cards, red_cards, feed_date AS loaded_on FROM player_feed
"""

OPERATIONAL_MATCHES_SQL = _q(_MATCH_CTES, "SELECT * FROM match_results")

OPERATIONAL_PLAYER_STATS_SQL = _q(_PLAYER_CTES, "SELECT * FROM player_stats")

OPERATIONAL_STANDINGS_SQL = _q(_MATCH_CTES, "SELECT * FROM points_table")

DEDUPED_PLAYER_STATS_SQL = """
SELECT team, jersey_no, player, position, appearances, substitutions, goals, penalties, yellow_cards, red_cards,
       feed_date AS loaded_on
FROM (SELECT *, row_number() OVER (PARTITION BY team, jersey_no, player ORDER BY feed_date,
        appearances DESC NULLS LAST, goals DESC NULLS LAST, penalties DESC NULLS LAST,
        substitutions DESC NULLS LAST, yellow_cards DESC NULLS LAST, red_cards DESC NULLS LAST,
        position DESC NULLS LAST) AS rn
      FROM player_feed) t
WHERE rn = 1
"""

LATEST_PLAYER_STATS_SQL = """
SELECT team, jersey_no, player, position, appearances, substitutions, goals, penalties, yellow_cards, red_cards,
       first_loaded, feed_date AS last_loaded
FROM (SELECT *, min(feed_date) OVER (PARTITION BY team, jersey_no, player) AS first_loaded,
        row_number() OVER (PARTITION BY team, jersey_no, player ORDER BY feed_date DESC,
        appearances DESC NULLS LAST, goals DESC NULLS LAST, penalties DESC NULLS LAST,
        substitutions DESC NULLS LAST, yellow_cards DESC NULLS LAST, red_cards DESC NULLS LAST,
        position DESC NULLS LAST) AS rn
      FROM player_feed WHERE team IS NOT NULL AND jersey_no IS NOT NULL AND player IS NOT NULL) t
WHERE rn = 1
"""

LATEST_STANDINGS_SQL = """
SELECT team, pos, played, won, drawn, lost, goals_for, goals_against, goal_diff, points, feed_date AS last_loaded
FROM (SELECT *, row_number() OVER (PARTITION BY team ORDER BY feed_date DESC, played DESC NULLS LAST,
        points DESC NULLS LAST, goal_diff DESC NULLS LAST, goals_for DESC NULLS LAST, pos DESC NULLS LAST,
        won DESC NULLS LAST, drawn DESC NULLS LAST, lost DESC NULLS LAST, goals_against DESC NULLS LAST) AS rn
      FROM standings_feed WHERE team IS NOT NULL) t
WHERE rn = 1
"""

STADIUM_DIM_SQL = "SELECT CAST(stadium_id AS BIGINT) AS stadium_id, stadium_name FROM stadium_list"

TEAM_DIM_SQL = _q(_MATCH_CTES, "SELECT * FROM team_dim")

TEAM_DIM_CONFLICTS_SQL = _q(_MATCH_CTES, """
SELECT p.team, CASE WHEN n_int = 0 THEN 'bad_pos' WHEN min_id IS NULL THEN 'no_stadium' ELSE 'taken' END AS reason,
       CASE WHEN n_int > 0 AND min_id IS NOT NULL THEN h.team_name END AS taken_by
FROM per_team p LEFT JOIN team_dim h ON h.team_id = p.min_id
WHERE p.team NOT IN (SELECT team_name FROM team_dim)""", more="""
per_team AS (
  SELECT team, count(TRY_CAST(trim(pos) AS INTEGER)) AS n_int,
         min(CASE WHEN TRY_CAST(trim(pos) AS INTEGER) IN (SELECT stadium_id FROM stadium_list)
                  THEN TRY_CAST(trim(pos) AS INTEGER) END) AS min_id
  FROM points_table WHERE team IS NOT NULL GROUP BY team
)""")

POS_DIM_SQL = _q(_PLAYER_CTES, "SELECT * FROM pos_dim")

DATE_DIM_SQL = _q(_MATCH_CTES, "SELECT * FROM date_dim")

MATCH_FACT_SQL = _q(_MATCH_CTES, "SELECT * FROM match_fact")

MATCH_REJECTS_SQL = _q(_MATCH_CTES, """
SELECT m.*, CASE WHEN h.team_name IS NULL AND a.team_name IS NULL THEN 'both'
                 WHEN h.team_name IS NULL THEN 'home' ELSE 'away' END AS reason
FROM match_results m LEFT JOIN team_dim h ON m.home_team = h.team_name LEFT JOIN team_dim a ON m.away_team = a.team_name
WHERE h.team_name IS NULL OR a.team_name IS NULL""")

TEAM_SIDE_SET_SQL = _q(_MATCH_CTES, """
SELECT home_team_id AS team_id, home_goals_scored AS goals_scored, date_id FROM match_fact
UNION SELECT away_team_id, away_goals_scored, date_id FROM match_fact""")

MATCH_STAR_VIEW_SQL = _q(_MATCH_CTES, """
SELECT f.match_id, f.date_id AS match_date, d.year, d.month, d.day, h.team_name AS home_team, a.team_name AS away_team,
       s.stadium_name, f.home_goals_scored, f.away_goals_scored, f.result
FROM match_fact f LEFT JOIN team_dim h ON f.home_team_id = h.team_id LEFT JOIN team_dim a ON f.away_team_id = a.team_id
LEFT JOIN stadium_dim s ON f.stadium_id = s.stadium_id LEFT JOIN date_dim d ON f.date_id = d.date_id""")

HOME_VS_AWAY_SQL = _q(_MATCH_CTES, """
SELECT t.team_id, t.team_name, CAST(h.g AS BIGINT) AS home_goals, CAST(a.g AS BIGINT) AS away_goals
FROM team_dim t
JOIN (SELECT home_team_id AS team_id, sum(home_goals_scored) AS g FROM match_fact GROUP BY 1) h USING (team_id)
LEFT JOIN (SELECT away_team_id AS team_id, sum(away_goals_scored) AS g FROM match_fact GROUP BY 1) a USING (team_id)""")

TEAM_MONTHLY_GOALS_SQL = _q(_MATCH_CTES, """
SELECT CAST(row_number() OVER (ORDER BY month, team_name) AS INTEGER) AS row_no, team_name, month, goals
FROM monthly""", more="""
team_set AS (
  SELECT home_team_id AS team_id, home_goals_scored AS goals, date_id FROM match_fact
  UNION SELECT away_team_id, away_goals_scored, date_id FROM match_fact
), monthly AS (
  SELECT t.team_name, d.month, CAST(sum(s.goals) AS BIGINT) AS goals
  FROM team_set s JOIN team_dim t USING (team_id) JOIN date_dim d USING (date_id) GROUP BY 1, 2
)""")

STADIUM_GOALS_SQL = _q(_MATCH_CTES, """
SELECT CAST(row_number() OVER (ORDER BY goals_scored DESC NULLS LAST, stadium_name) AS INTEGER) AS rank,
       stadium_name, goals_scored FROM per_name""", more="""
per_name AS (
  SELECT s.stadium_name, CAST(sum(f.home_goals_scored) + sum(f.away_goals_scored) AS BIGINT) AS goals_scored
  FROM match_fact f JOIN stadium_dim s USING (stadium_id) GROUP BY 1
)""")

MONTHLY_TREND_SQL = _q(_MATCH_CTES, """
SELECT m.team_id, t.team_name, m.year, m.month, m.matches, m.goals,
       CAST(m.goals - lag(m.goals) OVER (PARTITION BY m.team_id ORDER BY m.year, m.month) AS BIGINT) AS change
FROM monthly m LEFT JOIN team_dim t USING (team_id)""", more="""
monthly AS (
  SELECT team_id, CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
         count(*) AS matches, CAST(sum(gf) AS BIGINT) AS goals
  FROM sides GROUP BY 1, 2, 3
)""")

SLICED_FACT_SQL = _q(_MATCH_CTES, "SELECT * FROM match_fact WHERE home_team_id IN (1, 2, 3) OR away_team_id IN (1, 2, 3)")

WEAK_POINTS_SQL = _q(_MATCH_CTES, """
SELECT p.team_id, t.team_name, p.side, p.matches, p.for_rate, p.against_rate,
       p.for_rate < l.lf AS weak_attack, p.against_rate > l.la AS weak_defence
FROM per_team p JOIN league l USING (side) LEFT JOIN team_dim t USING (team_id)""", more="""
per_team AS (
  SELECT team_id, side, count(*) AS matches, sum(gf) / count(*) AS for_rate, sum(ga) / count(*) AS against_rate
  FROM scored_sides GROUP BY 1, 2
), league AS (
  SELECT side, sum(gf) / count(*) AS lf, sum(ga) / count(*) AS la FROM scored_sides GROUP BY 1
)""")

SEASON_HALVES_SQL = _q(_MATCH_CTES, """
SELECT s.team_id, t.team_name, CAST(s.season AS INTEGER) AS season,
       CASE WHEN month(s.date_id) >= 8 THEN 'first' ELSE 'second' END AS half, count(*) AS matches,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS BIGINT) AS points
FROM scored_sides s LEFT JOIN team_dim t USING (team_id) GROUP BY 1, 2, 3, 4""")

STANDINGS_FROM_RESULTS_SQL = _q(_MATCH_CTES, """
SELECT CAST(season AS INTEGER) AS season, CAST((team_id - 1) // 20 AS BIGINT) AS competition, b.team_id, t.team_name,
       CAST(row_number() OVER (PARTITION BY season, (team_id - 1) // 20 ORDER BY 3 * won + drawn DESC,
            goals_for - goals_against DESC, goals_for DESC, t.team_name, b.team_id) AS INTEGER) AS position,
       played, won, drawn, lost, goals_for, goals_against, goals_for - goals_against AS goal_diff,
       CAST(3 * won + drawn AS BIGINT) AS points
FROM tbl b LEFT JOIN team_dim t USING (team_id)""", more="""
tbl AS (
  SELECT season, team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
         count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM scored_sides GROUP BY 1, 2
)""")

CHECK_MATCH_FACT_KEY_SQL = _q(_MATCH_CTES, """
SELECT home_team_id, away_team_id, date_id, count(*) AS n FROM match_fact GROUP BY 1, 2, 3
HAVING count(*) > 1 OR home_team_id IS NULL OR away_team_id IS NULL OR date_id IS NULL""")

PLAYER_TEAM_ORPHANS_SQL = _q(_MATCH_CTES, """
SELECT team, count(*) AS n FROM player_feed
WHERE team IS NOT NULL AND team NOT IN (SELECT team_name FROM team_dim) GROUP BY 1""")

PLAYER_COLUMN_RULES_SQL = """
SELECT * FROM (VALUES
  ('team', 'not_null', (SELECT count(*) FROM player_feed WHERE team IS NULL)),
  ('jersey_no', 'not_null', (SELECT count(*) FROM player_feed WHERE jersey_no IS NULL)),
  ('player', 'not_null', (SELECT count(*) FROM player_feed WHERE player IS NULL)),
  ('team', 'max_50_chars', (SELECT count(*) FROM player_feed WHERE length(team) > 50)),
  ('player', 'max_50_chars', (SELECT count(*) FROM player_feed WHERE length(player) > 50)),
  ('position', 'max_50_chars', (SELECT count(*) FROM player_feed WHERE length(position) > 50))
) AS t(column_name, rule, violations)
"""

MATCH_CORRECTIONS_SQL = _q(_MATCH_CTES, """
SELECT match_date, home_team, away_team, list_sort(list(DISTINCT result)) AS results,
       min(delivery_day) AS first_delivery, max(delivery_day) AS last_delivery
FROM valid_lines WHERE result IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT result) >= 2""")

DUPLICATE_PLAYER_ROWS_SQL = """
SELECT feed_date, team, jersey_no, player, position, appearances, substitutions, goals, penalties, yellow_cards,
       red_cards, count(*) AS n
FROM player_feed GROUP BY ALL HAVING count(*) >= 2
"""

LATE_LINES_SQL = _q(_MATCH_CTES, """
SELECT file_name, line_no, match_date, delivery_day, CAST(delivery_day - match_date AS INTEGER) AS days_late
FROM valid_lines WHERE delivery_day - match_date > 7""")

PLAYER_DIM_SQL = _q(_PLAYER_CTES, "SELECT * FROM player_dim")

LAST_DAY_SNAPSHOT_SQL = _q(_PLAYER_CTES, """
SELECT player_name, team_id, pos_id, jersey_no FROM (
  SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY day DESC) AS rn FROM events) t
WHERE rn = 1 AND present""")

CURRENT_SQUADS_SQL = _q(_PLAYER_CTES, """
SELECT d.player_id, d.player_name, d.version, d.curr_team_id AS team_id, t.team_name, p.pos_name, d.valid_from
FROM player_dim d JOIN team_dim t ON t.team_id = d.curr_team_id JOIN pos_dim p ON p.pos_id = d.curr_pos_id
WHERE d.is_current""")

TRANSFERS_SQL = _q(_PLAYER_CTES, """
SELECT player_id, player_name, version, valid_from AS moved_on, prev_team_id AS from_team_id,
       curr_team_id AS to_team_id
FROM player_dim WHERE version > 1 AND curr_team_id <> prev_team_id""")

VERSION_AS_OF_SQL = _q(_PLAYER_CTES, """
SELECT d.player_id, l.as_of, d.version, d.curr_team_id, d.curr_pos_id
FROM (SELECT DISTINCT player AS player_name, loaded_on AS as_of FROM named_rows) l
JOIN player_dim d ON d.player_name = l.player_name AND d.valid_from <= l.as_of
                 AND (d.valid_to IS NULL OR l.as_of < d.valid_to)""")

TYPE1_JERSEY_SQL = _q(_PLAYER_CTES, """
SELECT d.*, j.jersey_no FROM player_dim d LEFT JOIN (
  SELECT player_name, jersey_no FROM (
    SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY day DESC) AS rn FROM events WHERE present) x
  WHERE rn = 1) j USING (player_name)""")

PLAYER_ROLLUP_SQL = _q(_PLAYER_CTES, """
SELECT d.player_id, d.curr_team_id AS team_id, d.curr_pos_id AS pos_id, CAST(sum(s.appearances) AS BIGINT) AS appearances,
       CAST(sum(s.goals) AS BIGINT) AS goals, CAST(sum(s.penalties) AS BIGINT) AS penalties
FROM player_dim d JOIN named_rows s ON s.player = d.player_name WHERE d.is_current GROUP BY 1, 2, 3""")

ROLLUP_RATIOS_SQL = _q(_PLAYER_CTES, f"""
SELECT player_id, team_id, pos_id, {_ratio('goals', 'appearances')} AS goals_per_appearance,
       {_ratio('penalties', 'goals')} AS penalties_ratio FROM (
  SELECT d.player_id, d.curr_team_id AS team_id, d.curr_pos_id AS pos_id, sum(s.appearances) AS appearances,
         sum(s.goals) AS goals, sum(s.penalties) AS penalties
  FROM player_dim d JOIN named_rows s ON s.player = d.player_name WHERE d.is_current GROUP BY 1, 2, 3) t""")

PLAYER_FACT_SQL = _q(_PLAYER_CTES, "SELECT * FROM player_fact")

_ATTACKER_ORDER = ("goals DESC NULLS LAST, goals_per_appearance DESC NULLS LAST, penalties ASC NULLS FIRST, "
                   "penalties_ratio ASC NULLS FIRST, player_id")

BEST_ATTACKERS_SQL = _q(_PLAYER_CTES, f"""
SELECT CAST(row_number() OVER (ORDER BY {_ATTACKER_ORDER}) AS INTEGER) AS rank, player_id, player_name, goals,
       goals_per_appearance FROM current_players""")

POSITION_LEADERBOARD_SQL = _q(_PLAYER_CTES, f"""
SELECT c.pos_id, p.pos_name, c.rank, c.player_id, c.player_name, c.goals, c.goals_per_appearance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY pos_id ORDER BY {_ATTACKER_ORDER}) AS INTEGER) AS rank
  FROM current_players) c LEFT JOIN pos_dim p USING (pos_id)
WHERE c.rank <= 3""")

SALE_CANDIDATES_SQL = _q(_PLAYER_CTES, """
SELECT player_id, player_name, pos_id, appearances, goals_per_appearance, pct_rank FROM (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY pos_id) = 1 THEN 0.0
                 ELSE percent_rank() OVER (PARTITION BY pos_id ORDER BY goals_per_appearance) END AS pct_rank
  FROM current_players WHERE appearances >= 10 AND goals_per_appearance IS NOT NULL) t
WHERE pct_rank <= 0.25""")

PLAYER_OF_SEASON_SQL = _q(_PLAYER_CTES, """
SELECT player_id, player_name, goals - penalties AS non_penalty_goals, goals_per_appearance
FROM current_players WHERE goals - penalties IS NOT NULL
ORDER BY goals - penalties DESC, goals_per_appearance DESC NULLS LAST, player_name, player_id LIMIT 1""")

HISTORY_PROBLEMS_SQL = _q(_PLAYER_CTES, "SELECT player_id, 'none' AS problem FROM player_dim WHERE false")


def _dim_chain(events: str, suffix: str) -> str:
    """The version chain (flagged, versions, ids, player_dim) over an events relation."""
    return f"""
flagged{suffix} AS (
  SELECT *, lag(team_id) OVER w AS lt, lag(pos_id) OVER w AS lp
  FROM {events} WHERE present WINDOW w AS (PARTITION BY player_name ORDER BY day)
),
versions{suffix} AS (
  SELECT player_name, day AS valid_from, team_id AS curr_team_id, pos_id AS curr_pos_id,
         row_number() OVER (PARTITION BY player_name ORDER BY day) AS version
  FROM flagged{suffix} WHERE lt IS NULL OR lt <> team_id OR lp <> pos_id
),
ids{suffix} AS (
  SELECT player_name, CAST(row_number() OVER (ORDER BY valid_from, player_name) AS BIGINT) AS player_id
  FROM versions{suffix} WHERE version = 1
),
player_dim{suffix} AS (
  SELECT i.player_id, CAST(v.version AS INTEGER) AS version, v.player_name,
         lag(curr_team_id) OVER w AS prev_team_id, curr_team_id,
         CAST(lag(curr_pos_id) OVER w AS INTEGER) AS prev_pos_id, CAST(curr_pos_id AS INTEGER) AS curr_pos_id,
         valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
  FROM versions{suffix} v JOIN ids{suffix} i USING (player_name)
  WINDOW w AS (PARTITION BY v.player_name ORDER BY v.version)
)"""


# The last delivery day L, the dimension D0 over the days before it and the snapshot of L.
_LAST_DAY_CTES = _PLAYER_CTES + """,
last_day AS (SELECT max(feed_date) AS l FROM player_feed),
events_d0 AS (SELECT * FROM events WHERE day < (SELECT l FROM last_day)),""" + _dim_chain("events_d0", "_d0") + """,
snap AS (
  SELECT player_name, team_id, pos_id FROM (
    SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY day DESC) AS rn FROM events) t
  WHERE rn = 1 AND present
),
changes AS (
  SELECT d.player_id, d.curr_team_id AS old_team_id, s.team_id AS new_team_id, d.curr_pos_id AS old_pos_id,
         s.pos_id AS new_pos_id, d.version, d.player_name
  FROM player_dim_d0 d JOIN snap s USING (player_name)
  WHERE d.is_current AND (d.curr_team_id <> s.team_id OR d.curr_pos_id <> s.pos_id)
)"""

SCD_DETECT_CHANGES_SQL = _q(_LAST_DAY_CTES, """
SELECT player_id, old_team_id, new_team_id, old_pos_id, new_pos_id FROM changes""")

SCD_INSERT_NEW_SQL = _q(_LAST_DAY_CTES, """
SELECT (SELECT coalesce(max(player_id), 0) FROM player_dim_d0)
         + CAST(row_number() OVER (ORDER BY s.player_name) AS BIGINT) AS player_id,
       1 AS version, s.player_name, CAST(NULL AS BIGINT) AS prev_team_id, s.team_id AS curr_team_id,
       CAST(NULL AS INTEGER) AS prev_pos_id, s.pos_id AS curr_pos_id, (SELECT l FROM last_day) AS valid_from,
       CAST(NULL AS DATE) AS valid_to, true AS is_current
FROM snap s WHERE s.player_name NOT IN (SELECT player_name FROM player_dim_d0)""")

SCD_CLOSE_VERSIONS_SQL = _q(_LAST_DAY_CTES, """
SELECT d.player_id, d.version, d.player_name, d.prev_team_id, d.curr_team_id, d.prev_pos_id, d.curr_pos_id,
       d.valid_from,
       CASE WHEN d.is_current AND c.player_id IS NOT NULL THEN (SELECT l FROM last_day) ELSE d.valid_to END AS valid_to,
       CASE WHEN d.is_current AND c.player_id IS NOT NULL THEN false ELSE d.is_current END AS is_current
FROM player_dim_d0 d LEFT JOIN changes c USING (player_id)""")

SCD_OPEN_VERSIONS_SQL = _q(_LAST_DAY_CTES, """
SELECT player_id, CAST(version + 1 AS INTEGER) AS version, player_name, old_team_id AS prev_team_id,
       new_team_id AS curr_team_id, old_pos_id AS prev_pos_id, new_pos_id AS curr_pos_id,
       (SELECT l FROM last_day) AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current
FROM changes""")

SCD_CHANGE_SUMMARY_SQL = _q(_PLAYER_CTES, """
SELECT d AS as_of, new_members, changed, in_snapshot - new_members - changed AS unchanged,
       members_before - (in_snapshot - new_members) AS absent
FROM per_day""", more="""
days AS (SELECT DISTINCT feed_date AS d FROM player_feed),
state AS (
  SELECT d, player_name, present FROM (
    SELECT days.d, e.player_name, e.present,
           row_number() OVER (PARTITION BY days.d, e.player_name ORDER BY e.day DESC) AS rn
    FROM days JOIN events e ON e.day <= days.d) t
  WHERE rn = 1
),
firsts AS (SELECT player_name, min(valid_from) AS first_day FROM player_dim GROUP BY 1),
per_day AS (
  SELECT days.d,
    (SELECT count(*) FROM firsts f WHERE f.first_day = days.d) AS new_members,
    (SELECT count(*) FROM player_dim p WHERE p.version > 1 AND p.valid_from = days.d) AS changed,
    (SELECT count(*) FROM state s WHERE s.d = days.d AND s.present) AS in_snapshot,
    (SELECT count(*) FROM firsts f WHERE f.first_day < days.d) AS members_before
  FROM days
)""")

_CUTOFF = "DATE '2029-12-31'"

_BOOT_CTES = _MATCH_CTES.replace("FROM standings_feed) t", f"FROM standings_feed WHERE feed_date <= {_CUTOFF}) t") + f""",
boot_stats AS (
  SELECT team, jersey_no, player, position, appearances, feed_date AS loaded_on
  FROM (SELECT *, min(feed_date) OVER (PARTITION BY team, jersey_no, player) AS first_day
        FROM player_feed WHERE feed_date <= {_CUTOFF}) t
  WHERE team IS NULL OR jersey_no IS NULL OR player IS NULL OR feed_date = first_day
),
all_stats AS (
  SELECT position, feed_date AS loaded_on
  FROM (SELECT *, min(feed_date) OVER (PARTITION BY team, jersey_no, player) AS first_day FROM player_feed) t
  WHERE team IS NULL OR jersey_no IS NULL OR player IS NULL OR feed_date = first_day
),
boot_pos AS (
  SELECT CAST(row_number() OVER (ORDER BY pos_name NULLS FIRST) AS INTEGER) AS pos_id, pos_name
  FROM (SELECT DISTINCT position AS pos_name FROM boot_stats) t
),
boot_top AS (
  SELECT * FROM (
    SELECT player AS player_name, team, position, row_number() OVER (PARTITION BY player ORDER BY
           appearances DESC NULLS LAST, team NULLS LAST, position NULLS LAST, jersey_no NULLS LAST) AS rn
    FROM boot_stats WHERE player IS NOT NULL) t WHERE rn = 1
),
boot_players AS (
  SELECT CAST(row_number() OVER (ORDER BY b.player_name) AS BIGINT) AS player_id, 1 AS version, b.player_name,
         CAST(NULL AS BIGINT) AS prev_team_id, t.team_id AS curr_team_id, CAST(NULL AS INTEGER) AS prev_pos_id,
         p.pos_id AS curr_pos_id, {_CUTOFF} AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current
  FROM boot_top b JOIN team_dim t ON t.team_name = b.team JOIN boot_pos p ON p.pos_name = b.position
)"""

SCD_INITIAL_LOAD_SQL = _q(_BOOT_CTES, "SELECT * FROM boot_players")

DIMENSION_EXTEND_SQL = _q(_BOOT_CTES, """
SELECT * FROM boot_pos
UNION ALL
SELECT CAST((SELECT max(pos_id) FROM boot_pos) + row_number() OVER (ORDER BY pos_name NULLS FIRST) AS INTEGER),
       pos_name
FROM (SELECT DISTINCT position AS pos_name FROM all_stats WHERE loaded_on > DATE '2029-12-31'
      EXCEPT SELECT pos_name FROM boot_pos) t""")

WAREHOUSE_BOOTSTRAP_SQL = _q(_BOOT_CTES, f"""
SELECT 'stadium_dim' AS table_name, (SELECT count(*) FROM stadium_list) AS rows
UNION ALL SELECT 'team_dim', (SELECT count(*) FROM team_dim)
UNION ALL SELECT 'pos_dim', (SELECT count(*) FROM boot_pos)
UNION ALL SELECT 'date_dim', (SELECT count(DISTINCT match_date) FROM match_results
                              WHERE delivery_day <= {_CUTOFF})
UNION ALL SELECT 'player_dim', (SELECT count(*) FROM boot_players)""")

STANDINGS_RECONCILIATION_SQL = _q(_MATCH_CTES, """
SELECT team_name, feed_date, figure, feed_value, computed_value FROM (
  SELECT f.team_name, f.feed_date, x.figure, x.feed_value, x.computed_value FROM feed_side f
  LEFT JOIN computed c ON c.team_id = f.team_id
  CROSS JOIN LATERAL (VALUES
    ('played', f.played, coalesce(c.played, 0)), ('won', f.won, coalesce(c.won, 0)),
    ('drawn', f.drawn, coalesce(c.drawn, 0)), ('lost', f.lost, coalesce(c.lost, 0)),
    ('goals_for', f.goals_for, coalesce(c.goals_for, 0)), ('goals_against', f.goals_against, coalesce(c.goals_against, 0)),
    ('points', f.points, coalesce(c.points, 0))) AS x(figure, feed_value, computed_value)) t
WHERE feed_value IS DISTINCT FROM computed_value""", more="""
feed_side AS (
  SELECT t.team_id, s.team AS team_name, s.feed_date, max(played) AS played, max(won) AS won, max(drawn) AS drawn,
         max(lost) AS lost, max(goals_for) AS goals_for, max(goals_against) AS goals_against, max(points) AS points
  FROM standings_feed s JOIN team_dim t ON t.team_name = s.team
  WHERE s.feed_date = (SELECT max(feed_date) FROM standings_feed s2 WHERE s2.team = s.team)
  GROUP BY 1, 2, 3
),
computed AS (
  SELECT f.team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
         count(*) FILTER (WHERE gf < ga) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against,
         3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS points
  FROM feed_side f JOIN scored_sides s ON s.team_id = f.team_id
  WHERE s.date_id <= f.feed_date
    AND s.date_id >= make_date(CASE WHEN month(f.feed_date) >= 8 THEN year(f.feed_date) ELSE year(f.feed_date) - 1 END, 8, 1)
  GROUP BY 1
)""")

LIVE_STANDINGS_SQL = _q(_MATCH_CTES, """
SELECT team, CAST(season AS INTEGER) AS season, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
       count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS BIGINT) AS points
FROM (
  SELECT home_team AS team, match_date, hg AS gf, ag AS ga FROM latest
  UNION ALL SELECT away_team, match_date, ag, hg FROM latest) s,
  LATERAL (SELECT CASE WHEN month(match_date) >= 8 THEN year(match_date) ELSE year(match_date) - 1 END AS season)
GROUP BY 1, 2""", more="""
latest AS (
  SELECT match_date, home_team, away_team, TRY_CAST(split_part(result, ':', 1) AS INTEGER) AS hg,
         TRY_CAST(split_part(result, ':', 2) AS INTEGER) AS ag FROM (
    SELECT *, row_number() OVER (PARTITION BY match_date, home_team, away_team
                                 ORDER BY loaded_at DESC, file_name DESC, line_no DESC) AS rn
    FROM valid_lines WHERE result IS NOT NULL) t
  WHERE rn = 1
)""")

RESULT_FILE_ROWS_SQL = """
SELECT file_name, line_no, CAST(try_strptime(match_date, '%d-%b-%Y') AS DATE) AS match_date, home_team, result,
       away_team
FROM match_feed
WHERE file_name NOT IN (
  SELECT file_name FROM match_feed WHERE match_date IS NOT NULL AND try_strptime(match_date, '%d-%b-%Y') IS NULL)
"""

PLAYER_FILE_ROWS_SQL = """
SELECT team, jersey_no, player, position, appearances, substitutions, goals, penalties, yellow_cards, red_cards,
       feed_date AS loaded_on
FROM player_feed
"""

DAILY_CSV_COUNTS_SQL = _q(_PLAYER_CTES, """
SELECT d.delivery_day, t.table_name, count(l.kind) FILTER (l.kind = 'staged') AS staged,
       count(l.kind) FILTER (l.kind = 'stored') AS inserted
FROM (SELECT strptime(right(file_name, 12)[:8], '%Y%m%d')::DATE AS delivery_day FROM match_feed
      UNION SELECT feed_date FROM player_feed UNION SELECT feed_date FROM standings_feed) d
CROSS JOIN (VALUES ('match_results'), ('player_stats'), ('points_table')) t(table_name)
LEFT JOIN (
  SELECT 'match_results' AS table_name, delivery_day, 'staged' AS kind FROM valid_lines
  UNION ALL SELECT 'match_results', delivery_day, 'stored' FROM match_results
  UNION ALL SELECT 'player_stats', feed_date, 'staged' FROM player_feed
  UNION ALL SELECT 'player_stats', loaded_on, 'stored' FROM player_stats
  UNION ALL SELECT 'points_table', feed_date, 'staged' FROM standings_feed
  UNION ALL SELECT 'points_table', loaded_on, 'stored' FROM points_table) l USING (table_name, delivery_day)
GROUP BY 1, 2""")

DAILY_STEP_COUNTS_SQL = _q(_PLAYER_CTES, """
SELECT d AS run_day, 'player_dim' AS step,
       (SELECT count(*) FROM player_dim p WHERE p.valid_from = d) AS inserted,
       (SELECT count(*) FROM player_dim p WHERE p.valid_to = d) AS updated
FROM run_days
UNION ALL
SELECT d, 'player_fact', (SELECT count(*) FROM key_firsts k WHERE k.first_day = d),
       (SELECT count(*) FROM player_dim p WHERE p.version = 1 AND p.valid_from <= d)
         - (SELECT count(*) FROM key_firsts k WHERE k.first_day = d)
FROM run_days
UNION ALL
SELECT d, 'match_fact', (SELECT count(*) FROM fact_days f WHERE f.delivery_day = d), 0 FROM run_days""", more="""
run_days AS (SELECT DISTINCT feed_date AS d FROM player_feed UNION SELECT DISTINCT CAST(strptime(regexp_extract(file_name, '_(\\d{8})\\.', 1), '%Y%m%d') AS DATE) FROM match_feed
             WHERE regexp_matches(file_name, '_\\d{8}\\.')),
key_firsts AS (SELECT player_id, curr_team_id, curr_pos_id, min(valid_from) AS first_day FROM player_dim GROUP BY 1, 2, 3),
fact_days AS (
  SELECT delivery_day FROM (
    SELECT *, min(delivery_day) OVER (PARTITION BY home_team_id, away_team_id, match_date) AS first_day
    FROM resolved_matches) t
  WHERE delivery_day = first_day
)""")

TEAM_FORM_SQL = _q(_MATCH_CTES, """
SELECT s.team_id, t.team_name, s.match_id, s.date_id, s.points,
       CAST(count(*) OVER w AS INTEGER) AS form_matches, CAST(sum(s.points) OVER w AS BIGINT) AS form_points,
       CAST(sum(s.gf - s.ga) OVER w AS BIGINT) AS form_goal_diff
FROM (
  SELECT match_id, date_id, home_team_id AS team_id, home_goals_scored AS gf, away_goals_scored AS ga,
         CAST(CASE WHEN home_goals_scored > away_goals_scored THEN 3
                   WHEN home_goals_scored = away_goals_scored THEN 1 ELSE 0 END AS INTEGER) AS points
  FROM match_fact WHERE home_goals_scored IS NOT NULL AND away_goals_scored IS NOT NULL
  UNION ALL
  SELECT match_id, date_id, away_team_id, away_goals_scored, home_goals_scored,
         CAST(CASE WHEN away_goals_scored > home_goals_scored THEN 3
                   WHEN away_goals_scored = home_goals_scored THEN 1 ELSE 0 END AS INTEGER)
  FROM match_fact WHERE home_goals_scored IS NOT NULL AND away_goals_scored IS NOT NULL) s
LEFT JOIN team_dim t USING (team_id)
WINDOW w AS (PARTITION BY s.team_id ORDER BY s.date_id, s.match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)""")

HEAD_TO_HEAD_SQL = _q(_MATCH_CTES, """
SELECT p.team_a_id, a.team_name AS team_a, p.team_b_id, b.team_name AS team_b, count(*) AS matches,
       count(*) FILTER (WHERE ga > gb) AS team_a_wins, count(*) FILTER (WHERE ga < gb) AS team_b_wins,
       count(*) FILTER (WHERE ga = gb) AS draws, CAST(sum(ga) AS BIGINT) AS team_a_goals,
       CAST(sum(gb) AS BIGINT) AS team_b_goals
FROM (
  SELECT least(home_team_id, away_team_id) AS team_a_id, greatest(home_team_id, away_team_id) AS team_b_id,
         CASE WHEN home_team_id < away_team_id THEN home_goals_scored ELSE away_goals_scored END AS ga,
         CASE WHEN home_team_id < away_team_id THEN away_goals_scored ELSE home_goals_scored END AS gb
  FROM match_fact WHERE home_goals_scored IS NOT NULL AND away_goals_scored IS NOT NULL) p
LEFT JOIN team_dim a ON a.team_id = p.team_a_id LEFT JOIN team_dim b ON b.team_id = p.team_b_id
GROUP BY 1, 2, 3, 4""")

CLEAN_MATCH_RESULTS_SQL = """
WITH lines AS (
  SELECT coalesce(CASE WHEN regexp_full_match(match_date, '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
                       THEN try_strptime(match_date, '%d-%b-%Y') END,
                  CASE WHEN regexp_full_match(match_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(match_date, '%Y-%m-%d') END)::DATE AS day,
         lower(trim(home_team)) AS home, lower(trim(away_team)) AS away, (loaded_at, file_name, line_no) AS sent,
         CASE WHEN regexp_full_match(trim(result, ' '), '[0-9]+:[0-9]+') THEN trim(result, ' ') END AS score
  FROM match_feed),
goals AS (SELECT *, split_part(score, ':', 1)::INT AS hg, split_part(score, ':', 2)::INT AS ag FROM lines),
names AS (SELECT lower(trim(team)) AS team, max(trim(team)) AS name FROM standings_feed WHERE team IS NOT NULL GROUP BY 1)
SELECT day AS match_date, h.name AS home_team, a.name AS away_team, arg_max(hg, sent) FILTER (score IS NOT NULL) AS home_goals,
       arg_max(ag, sent) FILTER (score IS NOT NULL) AS away_goals, count(*) AS lines, count(DISTINCT (hg, ag)) FILTER (score IS NOT NULL) AS scores
FROM goals JOIN names h ON h.team = home JOIN names a ON a.team = away WHERE day IS NOT NULL GROUP BY 1, 2, 3"""

LEAGUE_TABLE_BY_MATCHDAY_SQL = _q(_MATCH_CTES, """
SELECT m.season::INT AS season, m.competition, m.day AS match_day, t.team_id, n.team_name,
       row_number() OVER (PARTITION BY m.season, m.competition, m.day ORDER BY coalesce(sum(points), 0) DESC,
         coalesce(sum(gf - ga), 0) DESC, coalesce(sum(gf), 0) DESC, n.team_name, t.team_id)::INT AS position,
       count(s.team_id) AS played, coalesce(sum(points), 0)::BIGINT AS points, coalesce(sum(gf), 0)::BIGINT AS goals_for, coalesce(sum(gf - ga), 0)::BIGINT AS goal_diff
FROM (SELECT DISTINCT season, competition, date_id AS day FROM played) m
JOIN (SELECT DISTINCT season, competition, team_id FROM played) t USING (season, competition)
LEFT JOIN played s ON s.season = m.season AND s.team_id = t.team_id AND s.date_id <= m.day
JOIN team_dim n ON n.team_id = t.team_id GROUP BY m.season, m.competition, m.day, t.team_id, n.team_name""", more="""
played AS (
  SELECT season, (team_id - 1) // 20 AS competition, team_id, date_id, gf, ga,
         CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points FROM scored_sides)""")

PLAYER_SEASON_TOTALS_SQL = f"""
WITH stints AS (
  SELECT year(feed_date) - (month(feed_date) < 8)::INT AS season, lower(trim(team)) AS team, jersey_no, lower(trim(player)) AS name,
         max(trim(player)) AS player, max(appearances) AS a, max(goals) AS g, max(penalties) AS p
  FROM player_feed WHERE team IS NOT NULL AND jersey_no IS NOT NULL AND lower(trim(player)) <> 'trialist' GROUP BY 1, 2, 3, 4),
totals AS (
  SELECT season::INT AS season, max(player) AS player, count(DISTINCT team) AS teams, sum(a)::BIGINT AS appearances, sum(g)::BIGINT AS goals, sum(p)::BIGINT AS penalties
  FROM stints GROUP BY season, name),
rated AS (SELECT *, {_ratio('goals', 'appearances')} AS goals_per_appearance, {_ratio('penalties', 'goals')} AS penalties_ratio FROM totals)
SELECT *, row_number() OVER (PARTITION BY season ORDER BY goals DESC NULLS LAST, goals_per_appearance DESC NULLS LAST, penalties NULLS FIRST,
                             penalties_ratio NULLS FIRST, player)::INT AS rank FROM rated"""

MATCH_LINE_OUTCOMES_SQL = _q(_MATCH_CTES, """
SELECT a.file_name, a.line_no, strptime(right(a.file_name, 12)[:8], '%Y%m%d')::DATE AS delivery_day,
       CASE WHEN reason IS NOT NULL THEN 'invalid'
            WHEN NOT EXISTS (FROM match_results r WHERE r.match_date = v.match_date AND r.home_team = v.home_team AND r.away_team = v.away_team
                             AND r.result IS NOT DISTINCT FROM v.result AND r.delivery_day = v.delivery_day) THEN 'repeated'
            WHEN v.home_team NOT IN (SELECT team_name FROM team_dim) OR v.away_team NOT IN (SELECT team_name FROM team_dim) THEN 'unknown_team'
            WHEN EXISTS (FROM match_results r WHERE r.match_date = v.match_date AND r.home_team = v.home_team AND r.away_team = v.away_team
                         AND r.delivery_day < v.delivery_day) THEN 'already_loaded'
            ELSE 'loaded' END AS outcome
FROM annotated a LEFT JOIN (SELECT DISTINCT * FROM valid_lines) v USING (file_name, line_no)""")

MATCH_FACT_REJECTS_BY_DAY_SQL = _q(_MATCH_CTES, """
SELECT delivery_day, CASE WHEN h AND a THEN 'both' WHEN h THEN 'home' ELSE 'away' END AS reason, count(*) AS rejected, any_value(stored) AS stored
FROM (SELECT *, home_team NOT IN (SELECT team_name FROM team_dim) AS h, away_team NOT IN (SELECT team_name FROM team_dim) AS a,
             count(*) OVER (PARTITION BY delivery_day) AS stored FROM match_results) WHERE h OR a GROUP BY 1, 2""")

PLAYER_MONTHLY_TOTALS_SQL = """
WITH counted AS (
  SELECT year(feed_date) - (month(feed_date) < 8)::INT AS season, year(feed_date) AS y, month(feed_date) AS m, lower(trim(team)) AS team, jersey_no,
         lower(trim(player)) AS name, trim(player) AS spelled, appearances AS a, goals AS g, penalties AS p
  FROM player_feed WHERE team IS NOT NULL AND jersey_no IS NOT NULL AND lower(trim(player)) <> 'trialist'),
months AS (SELECT DISTINCT season, y, m, name FROM counted),
figures AS (
  SELECT o.season, o.y, o.m, o.name, c.team, c.jersey_no,
         coalesce(max(a), 0) - coalesce(max(a) FILTER ((c.y, c.m) < (o.y, o.m)), 0) AS a, coalesce(max(g), 0) - coalesce(max(g) FILTER ((c.y, c.m) < (o.y, o.m)), 0) AS g,
         coalesce(max(p), 0) - coalesce(max(p) FILTER ((c.y, c.m) < (o.y, o.m)), 0) AS p
  FROM months o JOIN counted c ON c.season = o.season AND c.name = o.name AND (c.y, c.m) <= (o.y, o.m) GROUP BY ALL),
names AS (SELECT season, name, max(spelled) AS player FROM counted GROUP BY ALL),
totals AS (SELECT y::INT AS year, m::INT AS month, player, sum(a)::BIGINT AS appearances, sum(g)::BIGINT AS goals, sum(p)::BIGINT AS penalties
           FROM figures JOIN names USING (season, name) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY goals DESC, appearances, penalties, player)::INT AS rank FROM totals"""

_TRUSTED_CTES = f"""trusted AS ({CLEAN_MATCH_RESULTS_SQL}),
team_ids AS (SELECT team_id, min(team_id) OVER (PARTITION BY lower(trim(team_name))) AS kept, lower(trim(team_name)) AS plain, team_name, stadium_id FROM team_dim),
found AS (
  SELECT c.match_date AS date_id, h.team_id AS home_team_id, a.team_id AS away_team_id, h.stadium_id, home_goals, away_goals,
         year(c.match_date) - (month(c.match_date) < 8)::INT AS season
  FROM trusted c JOIN team_ids h ON h.plain = lower(c.home_team) AND h.team_id = h.kept JOIN team_ids a ON a.plain = lower(c.away_team) AND a.team_id = a.kept)"""

MATCH_FACT_REPAIR_SQL = _q(_MATCH_CTES, """
SELECT coalesce(o.match_id, (SELECT max(match_id) FROM match_fact) + row_number() OVER (PARTITION BY o.match_id IS NULL ORDER BY date_id, home_team_id, away_team_id)) AS match_id,
       home_team_id, away_team_id, date_id, stadium_id::BIGINT AS stadium_id, home_goals AS home_goals_scored, away_goals AS away_goals_scored,
       CASE WHEN o.match_id IS NULL THEN 'added' WHEN n = 1 AND hg IS NOT DISTINCT FROM home_goals AND ag IS NOT DISTINCT FROM away_goals THEN 'kept' ELSE 'changed' END AS action
FROM found LEFT JOIN old o USING (date_id, home_team_id, away_team_id)""", more=_TRUSTED_CTES + """,
old AS (SELECT date_id, h.kept AS home_team_id, a.kept AS away_team_id, min(match_id) AS match_id, count(*) AS n, any_value(home_goals_scored) AS hg, any_value(away_goals_scored) AS ag
        FROM match_fact f JOIN team_ids h ON h.team_id = f.home_team_id JOIN team_ids a ON a.team_id = f.away_team_id GROUP BY 1, 2, 3)""")

MISSING_MATCH_RESULTS_SQL = _q(_MATCH_CTES, """
SELECT s.season::INT AS season, (h.team_id - 1) // 20 AS competition, h.team_id AS home_team_id, h.team_name AS home_team, a.team_id AS away_team_id, a.team_name AS away_team,
       (SELECT min(date_id) FROM found f WHERE f.season = s.season AND f.home_team_id = h.team_id AND f.away_team_id = a.team_id) AS match_date
FROM (SELECT season, (home_team_id - 1) // 20 AS competition FROM found UNION SELECT season, (away_team_id - 1) // 20 FROM found) s
JOIN team_ids h ON h.team_id = h.kept AND (h.team_id - 1) // 20 = s.competition
JOIN team_ids a ON a.team_id = a.kept AND (a.team_id - 1) // 20 = s.competition AND a.team_id <> h.team_id
WHERE NOT EXISTS (FROM found f WHERE f.season = s.season AND f.home_team_id = h.team_id AND f.away_team_id = a.team_id AND home_goals IS NOT NULL AND away_goals IS NOT NULL)""",
                               more=_TRUSTED_CTES)

DASHBOARD_TOTALS_SQL = _q(_MATCH_CTES, """
SELECT team_id, any_value(team_name) AS team_name, stadium_name, y::INT AS year, m::INT AS month, count(DISTINCT match_id) AS matches,
       sum(CASE WHEN team_id IS NULL OR team_id = home_team_id THEN home_goals_scored END)::BIGINT AS home_goals,
       sum(CASE WHEN team_id IS NULL OR team_id = away_team_id THEN away_goals_scored END)::BIGINT AS away_goals
FROM (
  SELECT f.*, t.team_id, t.team_name, g.stadium_name, p.y, p.m FROM match_fact f
  JOIN (SELECT team_id, team_name FROM team_dim UNION ALL SELECT NULL, NULL) t ON t.team_id IS NULL OR t.team_id IN (f.home_team_id, f.away_team_id)
  JOIN (SELECT stadium_id, stadium_name FROM stadium_dim WHERE stadium_name IS NOT NULL UNION ALL SELECT NULL, NULL) g ON g.stadium_id IS NULL OR g.stadium_id = f.stadium_id
  JOIN (SELECT DISTINCT year(date_id) AS y, month(date_id) AS m FROM match_fact UNION SELECT DISTINCT year(date_id), NULL FROM match_fact UNION SELECT NULL, NULL) p
    ON (p.y IS NULL OR p.y = year(f.date_id)) AND (p.m IS NULL OR p.m = month(f.date_id)))
GROUP BY team_id, stadium_name, y, m""")

PLAYER_DIM_REPAIR_SQL = _q(_PLAYER_CTES, """
SELECT player_id, row_number() OVER w::INT AS version, player_name, lag(team) OVER w AS prev_team_id, team AS curr_team_id, lag(pos) OVER w AS prev_pos_id, pos AS curr_pos_id,
       valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, members
FROM changes WHERE last IS DISTINCT FROM (team, pos) WINDOW w AS (PARTITION BY player_id ORDER BY valid_from)""", more="""
people AS (SELECT lower(trim(player_name)) AS plain, min(player_id) AS player_id, max(trim(player_name)) AS player_name, count(DISTINCT player_id) AS members FROM player_dim GROUP BY 1),
starts AS (SELECT lower(trim(player_name)) AS plain, valid_from, arg_max(curr_team_id, player_id) AS team, arg_max(curr_pos_id, player_id) AS pos FROM player_dim GROUP BY 1, 2),
changes AS (SELECT *, lag((team, pos)) OVER (PARTITION BY plain ORDER BY valid_from) AS last FROM starts JOIN people USING (plain))""")
