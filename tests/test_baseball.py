import pytest

from tabstat.plans import baseball as bb
from tests.oracle import assert_matches_sql, duck

SQL_CASES = [
    (bb.hof_inducted, bb.HOF_INDUCTED_SQL),
    (bb.hof_managers, bb.HOF_MANAGERS_SQL),
    (bb.hof_manager_leaderboard, bb.HOF_MANAGER_LEADERBOARD_SQL),
    (bb.hof_pitcher_totals, bb.HOF_PITCHER_TOTALS_SQL),
    (bb.hof_pitcher_batting_totals, bb.HOF_PITCHER_BATTING_TOTALS_SQL),
    (bb.hof_pitchers_combined, bb.HOF_PITCHERS_COMBINED_SQL),
    (bb.hof_member_totals, bb.HOF_MEMBER_TOTALS_SQL),
    (bb.player_batting_totals, bb.PLAYER_BATTING_TOTALS_SQL),
    (bb.manager_team_records, bb.MANAGER_TEAM_RECORDS_SQL),
    (bb.baseball_catalog, bb.BASEBALL_CATALOG_SQL),
    (bb.season_batting_leaders, bb.SEASON_BATTING_LEADERS_SQL),
    (bb.hof_candidate_cases, bb.HOF_CANDIDATE_CASES_SQL),
    (bb.franchise_history, bb.FRANCHISE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql_on_dirty_tables(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), odd, sql)


def test_teams_for_year(spark, sf01):
    out = bb.teams_for_year(spark, sf01, 2015)
    assert_matches_sql(out, sf01, bb.TEAMS_FOR_YEAR_SQL.format(year=2015))
    assert bb.teams_for_year(spark, sf01, 1700).count() == 0


def test_franchise_managers(spark, sf01):
    team = bb.busiest_team(spark, sf01)
    out = bb.franchise_managers(spark, sf01, team)
    assert out.count() > 0
    assert_matches_sql(out, sf01, bb.FRANCHISE_MANAGERS_SQL.format(team=team))


def test_leaderboard_rank_order(spark, sf01):
    pdf = bb.hof_manager_leaderboard(spark, sf01).orderBy("rank").toPandas()
    assert list(pdf["rank"]) == list(range(1, len(pdf) + 1))
    pct = pdf["wl_pct"].dropna().tolist()
    assert pct == sorted(pct, reverse=True)


def test_hof_manager_count(spark, sf01):
    expected = duck(sf01, f"SELECT count(*) AS n FROM ({bb.HOF_MANAGERS_SQL})")["n"][0]
    assert bb.hof_manager_count(spark, sf01) == expected


def test_approx_quantiles_within_rank_error(spark, sf01):
    out = bb.batting_at_bats_quantiles_approx(spark, sf01).toPandas()
    exact = duck(sf01, "SELECT lgID, AB FROM batting WHERE lgID IS NOT NULL")
    for _, row in out.iterrows():
        vals = sorted(exact.loc[exact.lgID == row.lgID, "AB"].dropna())
        n = len(vals)
        assert row.n == len(exact.loc[exact.lgID == row.lgID])
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            v = row[name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_distinct_players(spark, sf01):
    out = bb.batting_distinct_players_approx(spark, sf01).toPandas().set_index("yearID")
    exact = duck(sf01, "SELECT yearID, count(*) AS rows, count(DISTINCT playerID) AS players FROM batting GROUP BY 1")
    exact = exact.set_index("yearID")
    assert sorted(out.index) == sorted(exact.index)
    for y, row in exact.iterrows():
        assert out.loc[y, "rows"] == row["rows"]
        tol = 2 if row["players"] < 40 else 0.05 * row["players"]
        assert abs(out.loc[y, "players"] - row["players"]) <= tol
