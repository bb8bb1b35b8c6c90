"""Baseball history reports: hall of fame members, managers, pitching and batting totals.

Tables: ``teams`` (one row per season and club), ``hall_of_fame`` (one row per
ballot), ``managers`` (one row per manager spell), ``pitching`` and
``batting`` (one row per player, season and stint).  ``playerID`` links the
people tables; ``(yearID, teamID)`` links to ``teams``.

Each job takes the folder holding the tables and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their names; the tests run them on DuckDB as an independent
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.functions.numeric import safe_ratio
from tabstat.operators.relational import (
    key_totals,
    member_totals,
    members,
    ratio_leaderboard,
    semi_join,
)
from tabstat.sources.tables import query, read_table, register_tables, table_row_counts

BASEBALL_TABLES = ("teams", "hall_of_fame", "managers", "pitching", "batting")
PITCHING_TOTAL_COLUMNS = ("GS", "G", "W", "L", "IPouts", "CG", "SHO", "SV")
BATTING_TOTAL_COLUMNS = ("AB", "R", "H", "HR", "RBI", "BB", "SO")
LEADER_MEASURES = ("H", "HR", "RBI")
CAREER_BATTING_COLUMNS = ("AB", "R", "H", "doubles", "triples", "HR", "RBI", "SB", "BB", "SO")


def inducted_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct playerIDs with at least one ballot row marked inducted ('Y', case-sensitive)."""
    hof = read_table(spark, data_dir, "hall_of_fame")
    return members(hof, "playerID", F.col("inducted") == F.lit("Y"))


# ---------------------------------------------------------------- catalog


BASEBALL_CATALOG_SQL = """
SELECT 'teams' AS table_name, count(*)::BIGINT AS row_count FROM teams
UNION ALL SELECT 'hall_of_fame', count(*)::BIGINT FROM hall_of_fame
UNION ALL SELECT 'managers', count(*)::BIGINT FROM managers
UNION ALL SELECT 'pitching', count(*)::BIGINT FROM pitching
UNION ALL SELECT 'batting', count(*)::BIGINT FROM batting
"""


def baseball_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five baseball tables as SQL views and list each with its row count."""
    register_tables(spark, data_dir, BASEBALL_TABLES)
    return table_row_counts(spark, BASEBALL_TABLES)


TEAMS_FOR_YEAR_SQL = "SELECT * FROM teams WHERE yearID = {year}"


def teams_for_year(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Every column of the team rows of one season (the filter reaches the Parquet scan)."""
    return read_table(spark, data_dir, "teams").filter(F.col("yearID") == F.lit(year))


# ---------------------------------------------------------------- hall of fame


HOF_INDUCTED_SQL = """
SELECT playerID, yearid, category FROM hall_of_fame WHERE inducted = 'Y'
"""


def hof_inducted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player, year voted in and category for every ballot row marked inducted."""
    return (
        read_table(spark, data_dir, "hall_of_fame")
        .filter(F.col("inducted") == F.lit("Y"))
        .select("playerID", "yearid", "category")
    )


FRANCHISE_MANAGERS_SQL = "SELECT DISTINCT playerID FROM managers WHERE teamID = '{team}'"

# The same, for the default club: the one with the most manager spells.
BUSIEST_FRANCHISE_MANAGERS_SQL = """
SELECT DISTINCT playerID FROM managers
WHERE teamID = (SELECT teamID FROM managers GROUP BY teamID ORDER BY count(*) DESC, teamID LIMIT 1)
"""


def franchise_managers(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    """Distinct managers of one club (exact teamID) over all seasons.

    Without ``team`` the club with the most manager spells is used.
    """
    if team is None:
        team = busiest_team(spark, data_dir)
    return (
        read_table(spark, data_dir, "managers")
        .filter(F.col("teamID") == F.lit(team))
        .select("playerID")
        .distinct()
    )


def busiest_team(spark: SparkSession, data_dir: str) -> str:
    """The teamID with the most manager spells (ties to the smaller teamID)."""
    row = (
        read_table(spark, data_dir, "managers")
        .groupBy("teamID")
        .count()
        .orderBy(F.col("count").desc(), F.col("teamID").asc())
        .first()
    )
    return row["teamID"]


HOF_MANAGERS_SQL = """
SELECT DISTINCT m.playerID
FROM managers m
WHERE m.playerID IN (SELECT playerID FROM hall_of_fame WHERE inducted = 'Y')
"""


def hof_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct managers who were inducted into the hall of fame (any category)."""
    mgr = read_table(spark, data_dir, "managers").select("playerID")
    return semi_join(mgr, inducted_members(spark, data_dir), "playerID").distinct()


def hof_manager_count(spark: SparkSession, data_dir: str) -> int:
    """How many people managed a club and were inducted into the hall of fame."""
    return hof_managers(spark, data_dir).count()


HOF_MANAGER_LEADERBOARD_SQL = """
WITH seasons AS (
  SELECT DISTINCT playerID, G, W, L FROM managers
  WHERE playerID IN (SELECT playerID FROM hall_of_fame WHERE inducted = 'Y')
), totals AS (
  SELECT playerID, sum(G)::BIGINT AS G, sum(W)::BIGINT AS W, sum(L)::BIGINT AS L
  FROM seasons GROUP BY playerID
), scored AS (
  SELECT *, W::DOUBLE / nullif(W + L, 0) AS wl_pct FROM totals
)
SELECT (row_number() OVER (ORDER BY wl_pct DESC NULLS LAST, playerID))::INTEGER AS rank,
       playerID, G, W, L, wl_pct
FROM scored
"""


def hof_manager_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career games, wins, losses and win share of hall of fame managers, ranked by win share.

    Identical (playerID, G, W, L) spells count once, as a ``SELECT DISTINCT``
    over the joined rows does.  Ties in win share are broken by playerID.
    """
    mgr = read_table(spark, data_dir, "managers")
    totals = member_totals(
        mgr, inducted_members(spark, data_dir), "playerID", ["G", "W", "L"], distinct=True
    )
    board = ratio_leaderboard(totals, "playerID", "W", "L", "wl_pct")
    return board.select("rank", "playerID", "G", "W", "L", "wl_pct")


HOF_PITCHER_TOTALS_SQL = """
WITH seasons AS (
  SELECT DISTINCT playerID, GS, G, W, L, IPouts, CG, SHO, SV FROM pitching
  WHERE playerID IN (SELECT playerID FROM hall_of_fame WHERE inducted = 'Y')
)
SELECT playerID, sum(GS)::BIGINT AS GS, sum(G)::BIGINT AS G, sum(W)::BIGINT AS W,
       sum(L)::BIGINT AS L, sum(IPouts)::BIGINT AS IPouts, sum(CG)::BIGINT AS CG,
       sum(SHO)::BIGINT AS SHO, sum(SV)::BIGINT AS SV
FROM seasons GROUP BY playerID
"""


def hof_pitcher_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitching career totals of hall of fame members over distinct season tuples."""
    pit = read_table(spark, data_dir, "pitching")
    return member_totals(
        pit, inducted_members(spark, data_dir), "playerID", PITCHING_TOTAL_COLUMNS, distinct=True
    )


HOF_PITCHER_BATTING_TOTALS_SQL = """
SELECT b.playerID,
       sum(b.AB)::BIGINT AS AB, sum(b.R)::BIGINT AS R, sum(b.H)::BIGINT AS H,
       sum(b.HR)::BIGINT AS HR, sum(b.RBI)::BIGINT AS RBI, sum(b.BB)::BIGINT AS BB,
       sum(b.SO)::BIGINT AS SO
FROM batting b
JOIN (SELECT playerID FROM hall_of_fame WHERE inducted = 'Y') h ON b.playerID = h.playerID
JOIN (SELECT playerID FROM pitching) p ON b.playerID = p.playerID
GROUP BY b.playerID
"""


def hof_pitcher_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting totals of inducted pitchers as a join on playerID alone produces them.

    Joining batting, inducted ballots and pitching rows on the player only
    repeats each batting row once per (ballot, pitching row) pair.  Rather
    than materialise that product, each side is reduced to one row per
    player first -- batting sums, ballot count, pitching row count -- and the
    totals are multiplied: sum(x) * ballots * pitching_rows.  Same numbers,
    no row explosion, no skewed join.
    """
    hof = read_table(spark, data_dir, "hall_of_fame")
    ballots = (
        hof.filter(F.col("inducted") == F.lit("Y"))
        .groupBy("playerID")
        .agg(F.count(F.lit(1)).alias("_ballots"))
    )
    pitching_rows = (
        read_table(spark, data_dir, "pitching")
        .groupBy("playerID")
        .agg(F.count(F.lit(1)).alias("_pitching_rows"))
    )
    batting = read_table(spark, data_dir, "batting")
    bat = key_totals(batting, "playerID", BATTING_TOTAL_COLUMNS)
    joined = bat.join(ballots, "playerID").join(pitching_rows, "playerID")
    mult = F.col("_ballots") * F.col("_pitching_rows")
    return joined.select(
        "playerID", *[(F.col(c) * mult).cast("bigint").alias(c) for c in BATTING_TOTAL_COLUMNS]
    )


HOF_PITCHERS_COMBINED_SQL = f"""
WITH p AS ({HOF_PITCHER_TOTALS_SQL}), b AS ({HOF_PITCHER_BATTING_TOTALS_SQL})
SELECT p.playerID,
       p.GS AS p_GS, p.G AS p_G, p.W AS p_W, p.L AS p_L, p.IPouts AS p_IPouts,
       p.CG AS p_CG, p.SHO AS p_SHO, p.SV AS p_SV,
       b.AB AS b_AB, b.R AS b_R, b.H AS b_H, b.HR AS b_HR, b.RBI AS b_RBI,
       b.BB AS b_BB, b.SO AS b_SO
FROM p JOIN b ON p.playerID = b.playerID
"""


def hof_pitchers_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitching totals and (join-repeated) batting totals of inducted pitchers side by side."""
    p = hof_pitcher_totals(spark, data_dir)
    b = hof_pitcher_batting_totals(spark, data_dir)
    p = p.select("playerID", *[F.col(c).alias("p_" + c) for c in PITCHING_TOTAL_COLUMNS])
    b = b.select("playerID", *[F.col(c).alias("b_" + c) for c in BATTING_TOTAL_COLUMNS])
    return p.join(b, "playerID")


HOF_MEMBER_TOTALS_SQL = """
SELECT playerID, count(*)::BIGINT AS seasons,
       sum(AB)::BIGINT AS AB, sum(R)::BIGINT AS R, sum(H)::BIGINT AS H,
       sum(HR)::BIGINT AS HR, sum(RBI)::BIGINT AS RBI, sum(BB)::BIGINT AS BB,
       sum(SO)::BIGINT AS SO
FROM batting
WHERE playerID IN (SELECT playerID FROM hall_of_fame WHERE inducted = 'Y')
GROUP BY playerID
"""


def hof_member_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting totals of inducted members, each batting row counted once.

    A semi-join keeps the totals of members without multiplying them by the
    number of ballots.
    """
    batting = read_table(spark, data_dir, "batting")
    return member_totals(
        batting, inducted_members(spark, data_dir), "playerID", BATTING_TOTAL_COLUMNS, count_name="seasons"
    )


PLAYER_BATTING_TOTALS_SQL = """
SELECT playerID, count(*)::BIGINT AS rows,
       sum(AB)::BIGINT AS AB, sum(R)::BIGINT AS R, sum(H)::BIGINT AS H,
       sum(doubles)::BIGINT AS doubles, sum(triples)::BIGINT AS triples,
       sum(HR)::BIGINT AS HR, sum(RBI)::BIGINT AS RBI, sum(SB)::BIGINT AS SB,
       sum(BB)::BIGINT AS BB, sum(SO)::BIGINT AS SO
FROM batting GROUP BY playerID
"""


def player_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting totals for every player; map-side partial sums absorb the hot player."""
    batting = read_table(spark, data_dir, "batting")
    return key_totals(batting, "playerID", CAREER_BATTING_COLUMNS, count_name="rows")


MANAGER_TEAM_RECORDS_SQL = """
SELECT m.playerID, m.yearID, m.teamID, m.inseason,
       m.W AS mgr_W, m.L AS mgr_L, t.W AS team_W, t.L AS team_L,
       m.W::DOUBLE / nullif(t.W, 0) AS share
FROM (SELECT DISTINCT * FROM managers) m
JOIN teams t ON m.yearID = t.yearID AND m.teamID = t.teamID
"""


def manager_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct manager spell next to its team's season record, with the manager's win share."""
    mgr = read_table(spark, data_dir, "managers").distinct()
    teams = read_table(spark, data_dir, "teams").select(
        "yearID", "teamID", F.col("W").alias("team_W"), F.col("L").alias("team_L")
    )
    joined = mgr.join(teams, ["yearID", "teamID"])
    return joined.select(
        "playerID",
        "yearID",
        "teamID",
        "inseason",
        F.col("W").alias("mgr_W"),
        F.col("L").alias("mgr_L"),
        "team_W",
        "team_L",
        safe_ratio(F.col("W"), F.col("team_W")).alias("share"),
    )


# ---------------------------------------------------------------- approximate summaries


def batting_at_bats_quantiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Approximate quartiles and 90th percentile of at-bats per league.

    ``percentile_approx`` keeps a mergeable quantile sketch per league, so
    the aggregate is combined map-side like a sum.  Its accuracy parameter is
    set so the rank error stays ten times below ``rank_error``.
    """
    accuracy = int(max(100, round(10.0 / rank_error)))
    batting = read_table(spark, data_dir, "batting").filter(F.col("lgID").isNotNull())
    q = F.percentile_approx(F.col("AB"), [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = batting.groupBy("lgID").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "lgID",
        "n",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q90"])],
    )


def batting_distinct_players_approx(
    spark: SparkSession, data_dir: str, relative_error: float = 0.01
) -> DataFrame:
    """Exact rows and approximately counted distinct batters per season (HyperLogLog++)."""
    batting = read_table(spark, data_dir, "batting")
    return batting.groupBy("yearID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("playerID", rsd=relative_error).cast("bigint").alias("players"),
    )


# ---------------------------------------------------------------- seasons, careers and franchises


SEASON_BATTING_LEADERS_SQL = """
SELECT * FROM (
  SELECT yearID, lgID, measure, playerID, total,
         rank() OVER (PARTITION BY yearID, lgID, measure ORDER BY total DESC)::INTEGER AS rank
  FROM (
    SELECT yearID, lgID, 'H' AS measure, playerID, sum(H)::BIGINT AS total FROM batting GROUP BY ALL
    UNION ALL SELECT yearID, lgID, 'HR', playerID, sum(HR)::BIGINT FROM batting GROUP BY ALL
    UNION ALL SELECT yearID, lgID, 'RBI', playerID, sum(RBI)::BIGINT FROM batting GROUP BY ALL
  ) WHERE total IS NOT NULL
) WHERE rank <= 10
"""


def season_batting_leaders(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """The leading batters of every season and league in hits, home runs and runs batted in.

    A player's stints in one league are added up.  Players tied for the last
    place all appear; one without any known value is not ranked.
    """
    batting = read_table(spark, data_dir, "batting")
    totals = batting.groupBy("yearID", "lgID", "playerID").agg(*[F.sum(c).cast("bigint").alias(c) for c in LEADER_MEASURES])
    long = totals.unpivot(["yearID", "lgID", "playerID"], list(LEADER_MEASURES), "measure", "total").filter("total IS NOT NULL")
    best_first = Window.partitionBy("yearID", "lgID", "measure").orderBy(F.desc("total"))
    ranked = long.withColumn("rank", F.rank().over(best_first)).filter(F.col("rank") <= places)
    return ranked.select("yearID", "lgID", "measure", "playerID", "total", "rank")


HOF_CANDIDATE_CASES_SQL = """
SELECT c.*, b.H, b.HR, p.pitching_W, m.managed_W
FROM (
  SELECT playerID, min(yearid) AS first_year, count(DISTINCT yearid)::BIGINT AS years,
         max(CASE WHEN ballots > 0 THEN votes::DOUBLE / ballots END) AS best_vote_share,
         min(CASE WHEN inducted = 'Y' THEN yearid END) AS inducted_year
  FROM hall_of_fame GROUP BY playerID
) c
LEFT JOIN (SELECT playerID, sum(H)::BIGINT AS H, sum(HR)::BIGINT AS HR FROM batting GROUP BY playerID) b USING (playerID)
LEFT JOIN (SELECT playerID, sum(W)::BIGINT AS pitching_W FROM pitching GROUP BY playerID) p USING (playerID)
LEFT JOIN (SELECT playerID, sum(W)::BIGINT AS managed_W FROM managers GROUP BY playerID) m USING (playerID)
"""


def hof_candidate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots, best vote share, induction and career record of every hall of fame candidate.

    Each career table is summed per player before the join, so its number of
    rows never changes a total from another; candidates without a career row stay.
    """
    cases = read_table(spark, data_dir, "hall_of_fame").groupBy("playerID").agg(
        F.min("yearid").alias("first_year"),
        F.count_distinct("yearid").alias("years"),
        F.max(F.when(F.col("ballots") > 0, F.col("votes") / F.col("ballots"))).alias("best_vote_share"),
        F.min(F.when(F.col("inducted") == "Y", F.col("yearid"))).alias("inducted_year"),
    )
    batting = key_totals(read_table(spark, data_dir, "batting"), "playerID", ("H", "HR"))
    pitching = key_totals(read_table(spark, data_dir, "pitching"), "playerID", ("W",)).withColumnRenamed("W", "pitching_W")
    managing = key_totals(read_table(spark, data_dir, "managers"), "playerID", ("W",)).withColumnRenamed("W", "managed_W")
    return cases.join(batting, "playerID", "left").join(pitching, "playerID", "left").join(managing, "playerID", "left")


# A report to read and change: any statement over the registered tables can take its place.
FRANCHISE_HISTORY_SQL = """
WITH records AS (
  SELECT DISTINCT franchID, yearID, teamID, W, L FROM teams
), spells AS (
  SELECT DISTINCT yearID, teamID, playerID, 1 AS managed FROM managers
  UNION ALL SELECT DISTINCT yearID, teamID, playerID, 0 FROM batting
  UNION ALL SELECT DISTINCT yearID, teamID, playerID, 0 FROM pitching
), people AS (
  SELECT r.franchID,
         count(DISTINCT CASE WHEN s.managed = 1 THEN s.playerID END) AS managers,
         count(DISTINCT h.playerID) AS hof_members
  FROM (SELECT DISTINCT franchID, yearID, teamID FROM records) r
  JOIN spells s ON s.yearID = r.yearID AND s.teamID = r.teamID
  LEFT JOIN (SELECT DISTINCT playerID FROM hall_of_fame WHERE inducted = 'Y') h ON h.playerID = s.playerID
  GROUP BY r.franchID
), best AS (
  SELECT franchID, yearID AS best_year,
         row_number() OVER (PARTITION BY franchID ORDER BY W / (W + L) DESC, yearID) AS place
  FROM records WHERE W + L > 0
), totals AS (
  SELECT franchID, min(yearID) AS first_year, max(yearID) AS last_year, count(DISTINCT yearID) AS seasons,
         CAST(sum(W) AS BIGINT) AS W, CAST(sum(L) AS BIGINT) AS L
  FROM records GROUP BY franchID
)
SELECT t.franchID, t.first_year, t.last_year, t.seasons, t.W, t.L, t.W / nullif(t.W + t.L, 0) AS win_share,
       b.best_year, coalesce(p.managers, 0) AS managers, coalesce(p.hof_members, 0) AS hof_members
FROM totals t
LEFT JOIN best b ON b.franchID = t.franchID AND b.place = 1
LEFT JOIN people p ON p.franchID = t.franchID
"""


def franchise_history(spark: SparkSession, data_dir: str, statement: str = FRANCHISE_HISTORY_SQL) -> DataFrame:
    """All-time record of every franchise, as a SQL report over the baseball tables registered by name."""
    register_tables(spark, data_dir, BASEBALL_TABLES)
    return query(spark, statement)
