"""Star-schema reports over the match and player facts.

Sums skip NULLs and are NULL when every value is NULL (SQL SUM semantics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import season_half, season_of
from touchline.operators.facts import team_sides
from touchline.operators.keys import number_rows


# ---- match reports -------------------------------------------------------------------------

def home_vs_away(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Goals each team scored at home and away.  Teams without a home match are omitted; a
    team without an away match has NULL away goals."""
    home = fact.groupBy(F.col("home_team_id").alias("team_id")).agg(
        F.sum("home_goals_scored").alias("home_goals"))
    away = fact.groupBy(F.col("away_team_id").alias("team_id")).agg(
        F.sum("away_goals_scored").alias("away_goals"))
    return (teams.select("team_id", "team_name").join(home, "team_id").join(away, "team_id", "left")
            .select("team_id", "team_name", F.col("home_goals").cast("bigint"), F.col("away_goals").cast("bigint")))


def union_team_matches(fact: DataFrame) -> DataFrame:
    """Home and away sides as (team_id, goals_scored, date_id), made distinct as a set."""
    return (team_sides(fact)
            .select("team_id", F.col("goals_for").alias("goals_scored"), "date_id")
            .distinct())


def team_monthly_goals(fact: DataFrame, teams: DataFrame, dates: DataFrame) -> DataFrame:
    """Goals per team per month number over all years together (set-union sides, so equal
    team/goals/day rows count once), numbered by month then team name."""
    sides = union_team_matches(fact)
    monthly = (sides.join(teams.select("team_id", "team_name"), "team_id")
               .join(dates.select(F.col("date_id"), "month"), "date_id")
               .groupBy("month", "team_name").agg(F.sum("goals_scored").alias("goals")))
    numbered = number_rows(monthly, [F.col("month").asc(), F.col("team_name").asc()], "row_no", id_type="int")
    return numbered.select("row_no", "team_name", "month", F.col("goals").cast("bigint"))


def stadium_goals(fact: DataFrame, stadiums: DataFrame) -> DataFrame:
    """SUM(home) + SUM(away) per stadium name (shared grounds merge), most first."""
    per_name = (fact.join(stadiums, "stadium_id")
                .groupBy("stadium_name")
                .agg((F.sum("home_goals_scored") + F.sum("away_goals_scored")).alias("goals_scored")))
    ranked = number_rows(per_name, [F.col("goals_scored").desc_nulls_last(), F.col("stadium_name").asc()],
                         "rank", id_type="int")
    return ranked.select("rank", "stadium_name", F.col("goals_scored").cast("bigint"))


def match_star_view(fact: DataFrame, teams: DataFrame, stadiums: DataFrame, dates: DataFrame) -> DataFrame:
    """Each fact row with both team names, the stadium name and the date parts."""
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team"))
    return (fact.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
            .join(stadiums, "stadium_id", "left").join(dates, "date_id", "left")
            .select("match_id", F.col("date_id").alias("match_date"), "year", "month", "day", "home_team",
                    "away_team", "stadium_name", "home_goals_scored", "away_goals_scored", "result"))


def monthly_trend(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Matches and goals per team per calendar month, in order, with the change from the
    team's previous month played (months without a match are skipped)."""
    monthly = (team_sides(fact)
               .groupBy("team_id", F.year("date_id").alias("year"), F.month("date_id").alias("month"))
               .agg(F.count(F.lit(1)).alias("matches"), F.sum("goals_for").alias("goals")))
    by_team = Window.partitionBy("team_id").orderBy("year", "month")
    trend = monthly.withColumn("change", F.col("goals") - F.lag("goals").over(by_team))
    return (trend.join(teams.select("team_id", "team_name"), "team_id", "left")
            .select("team_id", "team_name", "year", "month", "matches", F.col("goals").cast("bigint"),
                    F.col("change").cast("bigint")))


def sliced(fact: DataFrame, teams: list[int] | None = None, stadiums: list[int] | None = None) -> DataFrame:
    """Fact rows with either team in ``teams`` and the ground in ``stadiums``; an empty list
    means no restriction."""
    out = fact
    if teams:
        out = out.where(F.col("home_team_id").isin(teams) | F.col("away_team_id").isin(teams))
    if stadiums:
        out = out.where(F.col("stadium_id").isin(stadiums))
    return out


def _scored_sides(fact: DataFrame) -> DataFrame:
    return team_sides(fact.where(F.col("home_goals_scored").isNotNull() & F.col("away_goals_scored").isNotNull()))


def _result_counts(sides: DataFrame) -> list[F.Column]:
    won = F.col("goals_for") > F.col("goals_against")
    drawn = F.col("goals_for") == F.col("goals_against")
    return [F.count(F.lit(1)).alias("played"),
            F.count_if(won).alias("won"), F.count_if(drawn).alias("drawn"),
            F.count_if(F.col("goals_for") < F.col("goals_against")).alias("lost"),
            F.sum("goals_for").cast("bigint").alias("goals_for"),
            F.sum("goals_against").cast("bigint").alias("goals_against"),
            (F.count_if(won) * 3 + F.count_if(drawn)).alias("points")]


def team_weak_points(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Goals for and against per match by team and side, flagged against the league rate of
    that side (total goals on that side over the counted fact rows)."""
    sides = _scored_sides(fact)
    per_team = sides.groupBy("team_id", "side").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("goals_for").alias("gf"), F.sum("goals_against").alias("ga"))
    league = sides.groupBy("side").agg(
        (F.sum("goals_for") / F.count(F.lit(1))).alias("league_for"),
        (F.sum("goals_against") / F.count(F.lit(1))).alias("league_against"))
    rated = (per_team.join(F.broadcast(league), "side")
             .withColumn("for_rate", F.col("gf") / F.col("matches"))
             .withColumn("against_rate", F.col("ga") / F.col("matches")))
    return (rated.join(teams.select("team_id", "team_name"), "team_id", "left")
            .select("team_id", "team_name", "side", "matches", "for_rate", "against_rate",
                    (F.col("for_rate") < F.col("league_for")).alias("weak_attack"),
                    (F.col("against_rate") > F.col("league_against")).alias("weak_defence")))


def season_halves(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Matches, goals and points per team, season and half (August-December, January-July)."""
    sides = _scored_sides(fact).withColumn("season", season_of("date_id")).withColumn("half", season_half("date_id"))
    agg = sides.groupBy("team_id", "season", "half").agg(*_result_counts(sides))
    return (agg.join(teams.select("team_id", "team_name"), "team_id", "left")
            .select("team_id", "team_name", "season", "half", F.col("played").alias("matches"),
                    "goals_for", "goals_against", "points"))


def standings_from_results(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """League tables per season and competition (blocks of 20 team ids) recomputed from the
    fact, ranked by points, goal difference and goals for, then team name and id."""
    sides = _scored_sides(fact).withColumn("season", season_of("date_id"))
    table = (sides.groupBy("season", "team_id").agg(*_result_counts(sides))
             .withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
             .withColumn("competition", F.floor((F.col("team_id") - 1) / 20).cast("bigint"))
             .join(teams.select("team_id", "team_name"), "team_id", "left"))
    block = Window.partitionBy("season", "competition").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(),
        F.col("team_name").asc(), F.col("team_id").asc())
    return table.select("season", "competition", "team_id", "team_name",
                        F.row_number().over(block).cast("int").alias("position"),
                        "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points")


RECONCILED_FIGURES = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]


def standings_reconciliation(fact: DataFrame, teams: DataFrame, standings_feed: DataFrame) -> DataFrame:
    """Each team's latest delivered standings against totals recomputed from the fact for the
    season holding that delivery, up to its day; one row per disagreeing figure."""
    named = standings_feed.join(teams.select(F.col("team_name").alias("team"), "team_id"), "team")
    latest = named.groupBy("team", "team_id").agg(F.max("feed_date").alias("feed_date"))
    feed = (named.join(latest, ["team", "team_id", "feed_date"])
            .groupBy("team", "team_id", "feed_date")
            .agg(*[F.max(c).alias(f"feed_{c}") for c in RECONCILED_FIGURES]))
    season_start = F.make_date(season_of("feed_date"), F.lit(8), F.lit(1))
    window = (_scored_sides(fact)
              .join(feed.select("team_id", "feed_date"), "team_id")
              .where((F.col("date_id") >= season_start) & (F.col("date_id") <= F.col("feed_date"))))
    computed = window.groupBy("team_id", "feed_date").agg(*_result_counts(window))
    both = feed.join(computed, ["team_id", "feed_date"], "left")
    zero_if_none = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in RECONCILED_FIGURES}
    pairs = [F.struct(F.lit(c).alias("figure"), F.col(f"feed_{c}").alias("feed_value"),
                      zero_if_none[c].alias("computed_value")) for c in RECONCILED_FIGURES]
    return (both.select(F.col("team").alias("team_name"), "feed_date", F.explode(F.array(*pairs)).alias("f"))
            .select("team_name", "feed_date", "f.figure", F.col("f.feed_value").cast("int").alias("feed_value"),
                    "f.computed_value")
            .where(~F.col("feed_value").cast("bigint").eqNullSafe(F.col("computed_value"))))


def selection_totals(fact: DataFrame, teams: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Matches and goals for every selection of a team (on either side), a stadium name and a year or month; NULL leaves
    a choice open.  With a team, home_goals and away_goals are its own goals at home and away.

    Matches are added up per side, stadium and month first, so that only these sums are repeated for the selections."""
    none = F.lit(None)
    matches = fact.join(stadiums.select("stadium_id", "stadium_name"), "stadium_id", "left")
    once = F.when(F.col("home_team_id") == F.col("away_team_id"), 0).otherwise(1)
    sides = F.array(*(F.struct(team.cast("bigint").alias("team_id"), n.alias("matches"), home.cast("int").alias("home_goals"), away.cast("int").alias("away_goals"))
                      for team, n, home, away in ((none, F.lit(1), F.col("home_goals_scored"), F.col("away_goals_scored")),
                                                  (F.col("home_team_id"), F.lit(1), F.col("home_goals_scored"), none),
                                                  (F.col("away_team_id"), once, none, F.col("away_goals_scored")))))
    sums = [F.sum(c).alias(c) for c in ("matches", "home_goals", "away_goals")]
    monthly = (matches.select("stadium_name", F.year("date_id").alias("year"), F.month("date_id").alias("month"), F.inline(sides))
               .groupBy("team_id", "stadium_name", "year", "month").agg(*sums))
    period = lambda year, month: F.struct(year.cast("int").alias("year"), month.cast("int").alias("month"))
    periods = F.array(period(none, none), period(F.col("year"), none), period(F.col("year"), F.col("month")))
    places = F.array_distinct(F.array(none.cast("string"), F.col("stadium_name")))
    chosen = (monthly.withColumn("stadium_name", F.explode(places)).withColumn("period", F.explode(periods))
              .groupBy("team_id", "stadium_name", "period").agg(*sums))
    return chosen.join(teams.select("team_id", "team_name"), "team_id", "left").select(
        "team_id", "team_name", "stadium_name", "period.year", "period.month", "matches", "home_goals", "away_goals")


# ---- player reports ------------------------------------------------------------------------

def attacker_order() -> list:
    """Attacker ranking: goals, then efficiency, with penalty-heavy scorers lowered.  NULLs sort
    after numbers in descending order and before them in ascending order."""
    return [F.col("goals").desc_nulls_last(), F.col("goals_per_appearance").desc_nulls_last(),
            F.col("penalties").asc_nulls_first(), F.col("penalties_ratio").asc_nulls_first(),
            F.col("player_id").asc()]


def current_players(player_fact: DataFrame, player_dim: DataFrame) -> DataFrame:
    """Fact rows whose (player, team, position) is a current version: one row per player."""
    current = player_dim.where("is_current").select(
        "player_id", "player_name", F.col("curr_team_id").alias("team_id"), F.col("curr_pos_id").alias("pos_id"))
    return player_fact.join(current, ["player_id", "team_id", "pos_id"])


def best_attackers(player_fact: DataFrame, player_dim: DataFrame) -> DataFrame:
    """Every current player ranked as an attacker, no limit."""
    ranked = number_rows(current_players(player_fact, player_dim), attacker_order(), "rank", id_type="int")
    return ranked.select("rank", "player_id", "player_name", "goals", "goals_per_appearance")


def position_leaderboard(player_fact: DataFrame, player_dim: DataFrame, positions: DataFrame,
                         n: int = 3) -> DataFrame:
    """The top ``n`` current players of each position in attacker order.  The rank filter lets
    Spark keep only n rows per position in each task before the shuffle."""
    by_pos = Window.partitionBy("pos_id").orderBy(*attacker_order())
    top = (current_players(player_fact, player_dim)
           .withColumn("rank", F.row_number().over(by_pos).cast("int"))
           .where(F.col("rank") <= n))
    return (top.join(positions, "pos_id", "left")
            .select("pos_id", "pos_name", "rank", "player_id", "player_name", "goals", "goals_per_appearance"))


def sale_candidates(player_fact: DataFrame, player_dim: DataFrame, min_appearances: int = 10) -> DataFrame:
    """Eligible current players in the bottom quarter of their position by goals per appearance.

    pct_rank = (r - 1) / (n - 1) with r the rank (ties share the lowest) and n the eligible
    count of the position.  r comes from counts per distinct ratio value, so a crowded
    position is never sorted in one task.
    """
    eligible = (current_players(player_fact, player_dim)
                .where((F.col("appearances") >= min_appearances) & F.col("goals_per_appearance").isNotNull()))
    values = eligible.groupBy("pos_id", "goals_per_appearance").agg(F.count(F.lit(1)).alias("k"))
    by_value = Window.partitionBy("pos_id").orderBy("goals_per_appearance")
    ranks = (values
             .withColumn("r", F.sum("k").over(by_value.rowsBetween(Window.unboundedPreceding, 0)) - F.col("k") + 1)
             .withColumn("n", F.sum("k").over(Window.partitionBy("pos_id")))
             .withColumn("pct_rank", F.when(F.col("n") == 1, F.lit(0.0))
                         .otherwise((F.col("r") - 1) / (F.col("n") - 1)))
             .where(F.col("pct_rank") <= 0.25))
    return (eligible.join(ranks.select("pos_id", "goals_per_appearance", "pct_rank"),
                          ["pos_id", "goals_per_appearance"])
            .select("player_id", "player_name", "pos_id", "appearances", "goals_per_appearance", "pct_rank"))


def player_of_season(player_fact: DataFrame, player_dim: DataFrame) -> DataFrame:
    """The current player with the most non-penalty goals (one row, none if nobody qualifies)."""
    scored = (current_players(player_fact, player_dim)
              .withColumn("non_penalty_goals", F.col("goals") - F.col("penalties"))
              .where(F.col("non_penalty_goals").isNotNull()))
    return (scored.orderBy(F.col("non_penalty_goals").desc(), F.col("goals_per_appearance").desc_nulls_last(),
                           F.col("player_name").asc(), F.col("player_id").asc())
            .limit(1)
            .select("player_id", "player_name", "non_penalty_goals", "goals_per_appearance"))


def approx_goals_quantiles(player_fact: DataFrame, player_dim: DataFrame, min_appearances: int = 10,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of goals per appearance per position (rank error about n/accuracy)."""
    eligible = (current_players(player_fact, player_dim)
                .where((F.col("appearances") >= min_appearances) & F.col("goals_per_appearance").isNotNull()))
    q = F.percentile_approx(F.col("goals_per_appearance").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (eligible.groupBy("pos_id").agg(F.count(F.lit(1)).alias("players"), q.alias("q"))
            .select("pos_id", "players", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def approx_distinct_players(player_feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct player names per team (HyperLogLog++, relative error about ``rsd``)."""
    return (player_feed.where(F.col("team").isNotNull() & F.col("player").isNotNull())
            .groupBy("team").agg(F.approx_count_distinct("player", rsd).cast("double").alias("distinct_players")))


# ---- form and rivalries --------------------------------------------------------------------

def team_form(fact: DataFrame, teams: DataFrame, last: int = 5) -> DataFrame:
    """Each team's form at every scored match: points and goal difference over its ``last``
    scored matches up to and including this one (by date, then match id).  One window per
    team, whose rows are bounded by the fixture list."""
    sides = (fact.where(F.col("home_goals_scored").isNotNull() & F.col("away_goals_scored").isNotNull())
             .select("match_id", "date_id",
                     F.explode(F.array(
                         F.struct(F.col("home_team_id").alias("team_id"), F.col("home_goals_scored").alias("gf"),
                                  F.col("away_goals_scored").alias("ga")),
                         F.struct(F.col("away_team_id").alias("team_id"), F.col("away_goals_scored").alias("gf"),
                                  F.col("home_goals_scored").alias("ga")))).alias("s"))
             .select("match_id", "date_id", "s.*"))
    points = (F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0))
    recent = Window.partitionBy("team_id").orderBy("date_id", "match_id").rowsBetween(-(last - 1), 0)
    form = (sides.withColumn("points", points.cast("int"))
            .withColumn("form_matches", F.count(F.lit(1)).over(recent))
            .withColumn("form_points", F.sum("points").over(recent))
            .withColumn("form_goal_diff", F.sum(F.col("gf") - F.col("ga")).over(recent)))
    return (form.join(teams.select("team_id", "team_name"), "team_id", "left")
            .select("team_id", "team_name", "match_id", "date_id", "points", F.col("form_matches").cast("int"),
                    F.col("form_points").cast("bigint"), F.col("form_goal_diff").cast("bigint")))


def head_to_head(fact: DataFrame, teams: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, over all their scored matches in either venue:
    wins of each side of the pair (lower id first), draws and goals."""
    scored = fact.where(F.col("home_goals_scored").isNotNull() & F.col("away_goals_scored").isNotNull())
    low_home = F.col("home_team_id") < F.col("away_team_id")
    goals_a = F.when(low_home, F.col("home_goals_scored")).otherwise(F.col("away_goals_scored"))
    goals_b = F.when(low_home, F.col("away_goals_scored")).otherwise(F.col("home_goals_scored"))
    pairs = scored.select(F.least("home_team_id", "away_team_id").alias("team_a_id"),
                          F.greatest("home_team_id", "away_team_id").alias("team_b_id"),
                          goals_a.alias("ga"), goals_b.alias("gb"))
    record = pairs.groupBy("team_a_id", "team_b_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("ga") > F.col("gb")).alias("team_a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("team_b_wins"), F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("team_a_goals"), F.sum("gb").cast("bigint").alias("team_b_goals"))
    names = teams.select("team_id", "team_name")
    return (record.join(names.toDF("team_a_id", "team_a"), "team_a_id", "left")
            .join(names.toDF("team_b_id", "team_b"), "team_b_id", "left")
            .select("team_a_id", "team_a", "team_b_id", "team_b", "matches", "team_a_wins", "team_b_wins", "draws",
                    "team_a_goals", "team_b_goals"))
