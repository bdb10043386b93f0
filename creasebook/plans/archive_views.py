"""The archive's views as Spark SQL over its stored tables, in the order in which they build on each other.

The statements are stored with every build, so a later session needs nothing but the archive's folder.
"""

SQUADS = """
SELECT id, meta_date, team, player_name, CAST(squad_pos AS INT) AS squad_pos
FROM match_players
LATERAL VIEW explode(players) AS team, names
LATERAL VIEW posexplode(names) AS squad_pos, player_name
"""

MATCH_RESULT = """
SELECT id, meta_date, type,
  CASE
    WHEN type = 'wickets' THEN concat(winner, ' Won by ', try_element_at(margin, type), ' ', type)
    WHEN type = 'runs' THEN concat(winner, ' won by ', try_element_at(margin, type), ' ', type)
    WHEN type IS NULL AND eliminator IS NOT NULL
      THEN concat('match ', result, ' and ', eliminator, ' Eliminated from tournament')
    WHEN type IS NULL AND bowl_out IS NOT NULL THEN concat('match ', result, ' and in bowl out ', bowl_out, ' won')
    ELSE result
  END AS result_by
FROM (SELECT *, array_min(map_keys(margin)) AS type FROM match_outcomes)
"""

BATTING_SCORECARD = """
SELECT b.id, b.meta_date, b.team, b.batter, b.runs, b.balls, b.fours, b.sixes, b.sr, d.status
FROM batting_score b LEFT JOIN dismissals d ON b.id = d.id AND b.batter = d.wickets_player_out
"""

BATTER_ORDER = """
SELECT id, team, batter, CAST(dense_rank() OVER (PARTITION BY id, team ORDER BY first_ball, batter) AS INT) AS batter_order
FROM (SELECT id, team, batter, min(struct(over_no, ball)) AS first_ball FROM deliveries GROUP BY id, team, batter)
"""

BATTING_SCORECARD_ORDERED = """
SELECT s.*, o.batter_order
FROM batting_scorecard s LEFT JOIN batter_order o ON s.id = o.id AND s.team = o.team AND s.batter = o.batter
"""

BOWLER_ORDER = """
SELECT *, CAST(dense_rank() OVER (PARTITION BY id, team ORDER BY min_over_no) AS INT) AS bowler_order
FROM (SELECT id, team, bowler, min(over_no) AS min_over_no FROM deliveries GROUP BY id, team, bowler)
"""

BOWLING_SCORE_ORDERED = """
SELECT s.*, o.bowler_order
FROM bowling_score s LEFT JOIN bowler_order o ON s.id = o.id AND s.team = o.team AND s.bowler = o.bowler
"""

OVERS_STATUS = """
SELECT team, id,
  CASE WHEN last.over_no = 19 AND last.ball > 4 THEN '20' ELSE concat(last.over_no, '.', last.ball + 1) END AS over_status
FROM (SELECT id, team, max(struct(over_no, ball)) AS last FROM deliveries GROUP BY id, team)
"""

INNINGS_SCORE = """
SELECT s.team, s.id, s.sc_wicket, o.over_status
FROM (SELECT id, team, concat(sum(total), '-', count(wickets)) AS sc_wicket FROM deliveries GROUP BY id, team) s
JOIN overs_status o ON s.id <=> o.id AND s.team <=> o.team
"""

FALL_OF_WICKETS = """
SELECT id, team, array_join(transform(array_sort(collect_list(struct(n, entry))), x -> x.entry), ',') AS result
FROM (
  SELECT id, team, n, concat(running, '-', n, ' (', wickets_player_out, ',', over_no, '.', ball, ')') AS entry
  FROM (
    SELECT *, dense_rank() OVER (PARTITION BY id, team ORDER BY over_no, ball) AS n
    FROM (SELECT *, sum(total) OVER (PARTITION BY id, team ORDER BY over_no, ball) AS running FROM deliveries)
    WHERE wickets_player_out IS NOT NULL
  )
)
GROUP BY id, team
"""

YET_TO_BAT = """
SELECT id, team,
  array_join(transform(array_sort(collect_list(struct(squad_pos, player_name))), x -> x.player_name), ',') AS player_list
FROM squads s
WHERE NOT EXISTS (SELECT * FROM batting_score b WHERE b.id = s.id AND b.team = s.team AND b.batter = s.player_name)
GROUP BY id, team
"""

EXTRAS_SUMMARY = """
SELECT id, team, concat(lb + nb + wd, ' ( ', lb, ' LB,', nb, ' NB,', wd, ' WD)') AS extras
FROM (
  SELECT id, team, coalesce(sum(legbyes), 0) AS lb, coalesce(sum(noballs), 0) AS nb, coalesce(sum(wides), 0) AS wd
  FROM deliveries GROUP BY id, team
)
"""

VIEWS = {
    "squads": SQUADS,
    "match_result": MATCH_RESULT,
    "batting_scorecard": BATTING_SCORECARD,
    "batter_order": BATTER_ORDER,
    "batting_scorecard_ordered": BATTING_SCORECARD_ORDERED,
    "bowler_order": BOWLER_ORDER,
    "bowling_score_ordered": BOWLING_SCORE_ORDERED,
    "overs_status": OVERS_STATUS,
    "innings_score": INNINGS_SCORE,
    "fall_of_wickets": FALL_OF_WICKETS,
    "yet_to_bat": YET_TO_BAT,
    "extras_summary": EXTRAS_SUMMARY,
}
