"""Reference SQL (DuckDB dialect) stating what some queries return, over the raw tables.

Each statement reads the tables as views named after them (``match_files``,
``scorecard_requests``, ``people``). They are independent statements of the
results, written from the flat JSON rather than from the Spark plans, and the
test suite compares the Spark queries with them.
"""

from __future__ import annotations

# Each path's newest arrival and the documents of its body (an array gives one per element).
CURRENT_DOCUMENTS = """
cur AS (
  SELECT path, landed_at, body FROM (
    SELECT path, landed_at, body,
           row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) AS rn
    FROM match_files
  ) WHERE rn = 1
),
docs AS (
  SELECT path, replace(path, '.json', '') AS id, d.doc, d.pos - 1 AS doc_no
  FROM (
    SELECT path, CASE WHEN json_type(body::JSON) = 'ARRAY' THEN json_extract(body::JSON, '$[*]')
                      ELSE [body::JSON] END AS ds
    FROM cur
  ), unnest(ds) WITH ORDINALITY AS d(doc, pos)
)
"""

# The flat delivery rows of the first two innings of every current document.
DELIVERY_ROWS = CURRENT_DOCUMENTS + """,
inn AS (
  SELECT id, doc->>'$.meta.created' AS meta_date, i AS innings_no, json_extract(doc, '$.innings[' || i || ']') AS inn
  FROM docs, range(0, 2) AS r(i)
  WHERE json_extract(doc, '$.innings[' || i || ']') IS NOT NULL
),
ov AS (
  SELECT id, meta_date, innings_no, inn->>'$.team' AS team, o
  FROM inn, unnest(json_extract(inn, '$.overs[*]')) AS t(o)
),
dl AS (
  SELECT id, meta_date, team, innings_no::INT AS innings_no, (o->>'$.over')::INT AS over_no, (x.pos - 1)::INT AS ball, x.d
  FROM ov, unnest(json_extract(o, '$.deliveries[*]')) WITH ORDINALITY AS x(d, pos)
),
deliveries AS (
  SELECT id, meta_date, team, innings_no, over_no, ball,
         d->>'$.batter' AS batter, d->>'$.bowler' AS bowler, d->>'$.non_striker' AS non_striker,
         (d->>'$.runs.batter')::INT AS batter_runs, (d->>'$.runs.extras')::INT AS extras,
         (d->>'$.runs.total')::INT AS total,
         CAST(json_extract(d, '$.wickets') AS VARCHAR) AS wickets,
         json_extract(d, '$.wickets[0]')->>'$.kind' AS wickets_kind,
         json_extract(d, '$.wickets[0]')->>'$.player_out' AS wickets_player_out,
         (d->>'$.extras.legbyes')::INT AS legbyes, (d->>'$.extras.noballs')::INT AS noballs,
         (d->>'$.extras.wides')::INT AS wides,
         CASE WHEN json_extract(d, '$.wickets[0].fielders') IS NULL THEN NULL
              ELSE list_transform(json_extract(d, '$.wickets[0].fielders[*]'), lambda f: f->>'$.name') END AS fielders
  FROM dl
)
"""

FILE_MATCH_ID = "SELECT DISTINCT path, replace(path, '.json', '') AS id FROM match_files"

DELIVERIES = "WITH " + DELIVERY_ROWS + """
SELECT id, meta_date, team, innings_no, over_no, ball, batter, bowler, non_striker, batter_runs, extras, total,
       wickets, wickets_kind, wickets_player_out, legbyes, noballs, wides, fielders
FROM deliveries
"""

DELIVERIES_PER_OVER = "WITH " + DELIVERY_ROWS + """
SELECT id, team, over_no, count(*)::BIGINT AS n FROM deliveries GROUP BY id, team, over_no
"""

WICKET_KINDS = "WITH " + DELIVERY_ROWS + "SELECT DISTINCT wickets_kind FROM deliveries"

INNINGS_TOTALS = "WITH " + DELIVERY_ROWS + """
SELECT team, id, sum(total)::BIGINT AS runs, count(wickets)::BIGINT AS wickets, max(over_no)::INT AS last_over
FROM deliveries GROUP BY id, team
"""

INNINGS_OVERS_STARTED = "WITH " + DELIVERY_ROWS + """
SELECT team, id, sum(total)::BIGINT AS runs, count(wickets)::BIGINT AS wickets, (max(over_no) + 1)::BIGINT AS overs
FROM deliveries GROUP BY id, team
"""

# DuckDB counts give NULL when every predicate is NULL, so predicates are made total.
# Strike rate rounded half up in exact integer arithmetic, 0 with no balls.
BATTING_SCORE = "WITH " + DELIVERY_ROWS + """,
agg AS (
  SELECT id, meta_date, team, batter, sum(batter_runs)::BIGINT AS runs,
         (count(*) - count(wides))::BIGINT AS balls,
         count_if(coalesce(batter_runs = 4, false))::BIGINT AS fours, count_if(coalesce(batter_runs = 6, false))::BIGINT AS sixes
  FROM deliveries GROUP BY id, meta_date, team, batter
)
SELECT id, meta_date, team, batter, runs, balls, fours, sixes,
       CASE WHEN balls = 0 THEN 0::DECIMAL(10,2)
            ELSE ((((20000 * runs + balls) // (2 * balls)))::DECIMAL(18,0) / 100)::DECIMAL(10,2) END AS sr
FROM agg
"""

BOWLING_SCORE = "WITH " + DELIVERY_ROWS + """
SELECT id, meta_date, team, bowler, count(DISTINCT over_no)::BIGINT AS overs, sum(total)::BIGINT AS runs,
       sum(wides)::BIGINT AS wd, sum(noballs)::BIGINT AS nb,
       count_if(coalesce(wickets_kind IN ('bowled', 'caught', 'stumped', 'caught and bowled', 'lbw'), false))::BIGINT AS w
FROM deliveries GROUP BY id, meta_date, team, bowler
"""

DISMISSALS = "WITH " + DELIVERY_ROWS + """
SELECT id, meta_date, team, wickets_kind, wickets_player_out, bowler,
  CASE
    WHEN wickets_kind = 'caught' THEN 'c ' || fielders[1] || ' b ' || bowler
    WHEN wickets_kind = 'bowled' THEN 'b ' || bowler
    WHEN wickets_kind = 'lbw' THEN 'lbw ' || bowler
    WHEN wickets_kind = 'caught and bowled' THEN 'c&b ' || bowler
    WHEN wickets_kind = 'hit wicket' THEN 'hit wicket b ' || bowler
    WHEN wickets_kind IN ('retired out', 'retired not out', 'retired hurt', 'hit the ball twice',
                          'obstructing the field') THEN wickets_kind
    WHEN wickets_kind = 'stumped' THEN 'st ' || fielders[1] || ' b ' || bowler
    WHEN wickets_kind = 'run out' AND len(fielders) > 1 THEN 'run out (' || fielders[1] || ',' || fielders[2] || ')'
    WHEN wickets_kind = 'run out' AND len(fielders) = 1 THEN 'run out (' || fielders[1] || ')'
    ELSE wickets_kind
  END AS status
FROM deliveries WHERE wickets IS NOT NULL
"""

OVERS_STATUS = "WITH " + DELIVERY_ROWS + """,
last AS (SELECT id, team, arg_max(over_no, over_no * 1000 + ball) AS o, arg_max(ball, over_no * 1000 + ball) AS b
         FROM deliveries GROUP BY id, team)
SELECT team, id, CASE WHEN o = 19 AND b + 1 > 5 THEN '20' ELSE o::VARCHAR || '.' || (b + 1)::VARCHAR END AS over_status
FROM last
"""

INNINGS_SCORE = "WITH " + DELIVERY_ROWS + """,
last AS (SELECT id, team, sum(total) AS runs, count(wickets) AS wk,
                arg_max(over_no, over_no * 1000 + ball) AS o, arg_max(ball, over_no * 1000 + ball) AS b
         FROM deliveries GROUP BY id, team)
SELECT team, id, runs::VARCHAR || '-' || wk::VARCHAR AS sc_wicket,
       CASE WHEN o = 19 AND b + 1 > 5 THEN '20' ELSE o::VARCHAR || '.' || (b + 1)::VARCHAR END AS over_status
FROM last
"""

EXTRAS_SUMMARY = "WITH " + DELIVERY_ROWS + """,
agg AS (SELECT id, team, coalesce(sum(legbyes), 0) AS lb, coalesce(sum(noballs), 0) AS nb,
               coalesce(sum(wides), 0) AS wd FROM deliveries GROUP BY id, team)
SELECT id, team, (lb + nb + wd)::VARCHAR || ' ( ' || lb::VARCHAR || ' LB,' || nb::VARCHAR || ' NB,'
       || wd::VARCHAR || ' WD)' AS extras
FROM agg
"""

FALL_OF_WICKETS = "WITH " + DELIVERY_ROWS + """,
run AS (SELECT id, team, over_no, ball, wickets_player_out,
               sum(total) OVER (PARTITION BY id, team ORDER BY over_no, ball
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
        FROM deliveries),
wk AS (SELECT *, dense_rank() OVER (PARTITION BY id, team ORDER BY over_no, ball) AS n
       FROM run WHERE wickets_player_out IS NOT NULL)
SELECT id, team,
       string_agg(running::VARCHAR || '-' || n::VARCHAR || ' (' || wickets_player_out || ',' || over_no::VARCHAR
                  || '.' || ball::VARCHAR || ')', ',' ORDER BY n) AS result
FROM wk GROUP BY id, team
"""

BOWLER_ORDER = "WITH " + DELIVERY_ROWS + """,
firsts AS (SELECT id, team, bowler, min(over_no)::INT AS min_over_no FROM deliveries GROUP BY id, team, bowler)
SELECT id, team, bowler, min_over_no,
       dense_rank() OVER (PARTITION BY id, team ORDER BY min_over_no)::INT AS bowler_order
FROM firsts
"""

POWERPLAY_SCORES = "WITH " + DELIVERY_ROWS + """
SELECT id, team,
       coalesce(sum(CASE WHEN over_no BETWEEN 0 AND 5 THEN total END), 0)::BIGINT AS pp_runs,
       count_if(coalesce(over_no BETWEEN 0 AND 5 AND wickets IS NOT NULL, false))::BIGINT AS pp_wickets,
       count_if(coalesce(over_no BETWEEN 0 AND 5 AND wides IS NULL AND noballs IS NULL, false))::BIGINT AS pp_balls
FROM deliveries GROUP BY id, team
"""

OVER_PROGRESSION = "WITH " + DELIVERY_ROWS + """,
per_over AS (SELECT id, team, over_no, coalesce(sum(total), 0) AS runs, count(wickets) AS wickets
             FROM deliveries GROUP BY id, team, over_no)
SELECT id, team, over_no, runs::BIGINT AS runs, wickets::BIGINT AS wickets,
       sum(runs) OVER (PARTITION BY id, team ORDER BY over_no)::BIGINT AS cum_runs,
       sum(wickets) OVER (PARTITION BY id, team ORDER BY over_no)::BIGINT AS cum_wickets
FROM per_over
"""

MATCH_TOSS = "WITH " + CURRENT_DOCUMENTS + """
SELECT id, doc->>'$.meta.created' AS meta_date, doc->>'$.info.toss.decision' AS decision,
       doc->>'$.info.toss.winner' AS winner
FROM docs
"""

TOSS_LINE = "WITH " + CURRENT_DOCUMENTS + """
SELECT id, 'Toss: ' || (doc->>'$.info.toss.winner') || ',elected ' || (doc->>'$.info.toss.decision') || ' first'
       AS toss_line
FROM docs
"""

SQUADS = "WITH " + CURRENT_DOCUMENTS + """,
teams AS (SELECT id, doc->>'$.meta.created' AS meta_date, k AS team, json_extract(doc, '$.info.players."' || k || '"') AS names
          FROM docs, unnest(json_keys(json_extract(doc, '$.info.players'))) AS t(k))
SELECT id, meta_date, team, p.name AS player_name, (p.pos - 1)::INT AS squad_pos
FROM teams, unnest(json_extract_string(names, '$[*]')) WITH ORDINALITY AS p(name, pos)
"""

EVENT_YEARS = "WITH " + CURRENT_DOCUMENTS + """,
years AS (SELECT DISTINCT year(try_strptime(doc->>'$.meta.created', '%Y-%m-%d'))::INT AS year FROM docs)
SELECT year, row_number() OVER (ORDER BY year DESC NULLS LAST)::INT AS position FROM years
"""

# Lowest id, in string order, per selectable (year, event, ordered team pair).
FIND_MATCH = "WITH " + CURRENT_DOCUMENTS + """,
sel AS (SELECT id, year(try_strptime(doc->>'$.meta.created', '%Y-%m-%d'))::INT AS year,
               doc->>'$.info.event.name' AS name, doc->>'$.info.teams[0]' AS team1, doc->>'$.info.teams[1]' AS team2
        FROM docs)
SELECT year, name, team1, team2, min(id) AS id FROM sel
WHERE year IS NOT NULL AND name IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL
GROUP BY year, name, team1, team2
"""

FIND_FIXTURE = FIND_MATCH.replace("SELECT year, name, team1, team2, min(id) AS id FROM sel", """SELECT year, name, team1, team2, min(id) AS id
FROM (SELECT id, year, name FROM sel) JOIN (SELECT id, team1, team2 FROM sel) USING (id)""")

RESOLVE_SCORECARD_REQUESTS = FIND_MATCH.replace("SELECT year, name, team1, team2, min(id) AS id FROM sel", """,
fm AS (SELECT year, name, team1, team2, min(id) AS id FROM sel""", 1).replace(
    "GROUP BY year, name, team1, team2\n", """GROUP BY year, name, team1, team2),
reqs AS (SELECT DISTINCT request_id, year, event_name, team1, team2 FROM scorecard_requests)
SELECT r.request_id, r.year, r.event_name, r.team1, r.team2, fm.id, fm.id IS NOT NULL AS found
FROM reqs r LEFT JOIN fm ON fm.year = r.year AND fm.name = r.event_name AND fm.team1 = r.team1 AND fm.team2 = r.team2
""", 1)

# Ids that more than one current document yields; page-level and archive reports leave them out.
SHARED_IDS = """,
shared AS (SELECT id FROM docs GROUP BY id HAVING count(*) > 1)
"""

DISMISSAL_KIND_COUNTS = "WITH " + DELIVERY_ROWS + """
SELECT year(try_strptime(meta_date, '%Y-%m-%d'))::INT AS year, wickets_kind, count(*)::BIGINT AS n
FROM deliveries WHERE wickets IS NOT NULL GROUP BY ALL
"""

DELIVERY_INTEGRITY_VIOLATIONS = "WITH " + DELIVERY_ROWS + """,
pos AS (SELECT id, team, over_no, ball, count(*) AS n_rows,
               count_if(coalesce(batter_runs + extras <> total, true)) AS bad
        FROM deliveries GROUP BY id, team, over_no, ball)
SELECT id, team, over_no, ball, 'runs_sum' AS rule, bad::BIGINT AS n FROM pos WHERE bad > 0
UNION ALL
SELECT id, team, over_no, ball, 'duplicate_position' AS rule, n_rows::BIGINT AS n FROM pos WHERE n_rows > 1
"""

INNINGS_RECONCILIATION = "WITH " + DELIVERY_ROWS + """,
agg AS (SELECT id, team, coalesce(sum(total), 0) AS t,
               coalesce(sum(batter_runs), 0) + coalesce(sum(extras), 0) AS be,
               count_if(coalesce(wides IS NULL AND noballs IS NULL, false)) AS lb
        FROM deliveries GROUP BY id, team)
SELECT id, team, t::BIGINT AS total_runs, be::BIGINT AS bat_plus_extras, t::BIGINT AS bowler_runs,
       lb::BIGINT AS legal_balls, (t = be) AS balanced
FROM agg
"""

TOP_TEAM_TOTALS = "WITH " + DELIVERY_ROWS + """,
tot AS (SELECT id, team, sum(total)::BIGINT AS runs, count(wickets)::BIGINT AS wickets FROM deliveries GROUP BY id, team),
ranked AS (SELECT *, (rank() OVER (ORDER BY runs DESC))::INT AS rank FROM tot WHERE runs IS NOT NULL)
SELECT id, team, runs, wickets, rank FROM ranked WHERE rank <= 10
"""

PARTNERSHIPS = "WITH " + DELIVERY_ROWS + SHARED_IDS + """,
marked AS (SELECT id, team, total, wides, wickets_player_out IS NOT NULL AS is_w,
                  1 + coalesce(sum(CASE WHEN wickets_player_out IS NOT NULL THEN 1 ELSE 0 END) OVER (
                      PARTITION BY id, team ORDER BY over_no, ball ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stand
           FROM deliveries WHERE id NOT IN (SELECT id FROM shared))
SELECT id, team, stand::INT AS stand, coalesce(sum(total), 0)::BIGINT AS runs,
       count_if(wides IS NULL)::BIGINT AS balls, NOT bool_or(is_w) AS unbroken
FROM marked GROUP BY id, team, stand
"""

HEAD_TO_HEAD = "WITH " + CURRENT_DOCUMENTS + SHARED_IDS + """,
m AS (SELECT id, doc->>'$.info.teams[0]' AS t1, doc->>'$.info.teams[1]' AS t2,
             doc->>'$.info.outcome.winner' AS winner, doc->>'$.info.outcome.result' AS result
      FROM docs WHERE id NOT IN (SELECT id FROM shared)),
p AS (SELECT least(t1, t2) AS team_a, greatest(t1, t2) AS team_b, winner, result
      FROM m WHERE t1 IS NOT NULL AND t2 IS NOT NULL AND t1 <> t2)
SELECT team_a, team_b, count(*)::BIGINT AS played,
       count_if(coalesce(winner = team_a, false))::BIGINT AS a_won, count_if(coalesce(winner = team_b, false))::BIGINT AS b_won,
       count_if(coalesce(result = 'tie', false))::BIGINT AS tied,
       count_if(coalesce(result = 'no result', false))::BIGINT AS no_result
FROM p GROUP BY team_a, team_b
"""

UMPIRE_APPEARANCES = "WITH " + CURRENT_DOCUMENTS + """,
u AS (SELECT DISTINCT id, try_strptime(doc->>'$.meta.created', '%Y-%m-%d')::DATE AS d, name AS umpire
      FROM docs, unnest(json_extract_string(doc, '$.info.officials.umpires[*]')) AS t(name)
      WHERE name IS NOT NULL)
SELECT umpire, count(DISTINCT id)::BIGINT AS matches, min(d) AS first_date, max(d) AS last_date
FROM u GROUP BY umpire
"""

PLAYER_OF_MATCH_AWARDS = "WITH " + CURRENT_DOCUMENTS + """,
a AS (SELECT DISTINCT path, doc_no, year(try_strptime(doc->>'$.meta.created', '%Y-%m-%d'))::INT AS year, name
      FROM docs, unnest(json_extract_string(doc, '$.info.player_of_match[*]')) AS t(name)
      WHERE name IS NOT NULL)
SELECT name, year, count(*)::BIGINT AS awards FROM a GROUP BY name, year
"""

# Readability of every arrival: empty text, text that is not JSON, or JSON of another shape.
ARRIVAL_READABILITY = """
arr AS (
  SELECT DISTINCT path, landed_at,
    CASE WHEN trim(body, ' \t\n\r') = '' THEN 'empty'
         WHEN NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body::JSON) = 'OBJECT' THEN NULL
         WHEN json_type(body::JSON) = 'ARRAY'
              AND list_bool_and(list_transform(json_extract(body::JSON, '$[*]'), lambda x: json_type(x) = 'OBJECT'))
              THEN NULL
         WHEN json_type(body::JSON) = 'ARRAY' AND json_array_length(body::JSON) = 0 THEN NULL
         ELSE 'bad_shape' END AS reason
  FROM match_files
)
"""

QUARANTINE_BAD_FILES = "WITH " + ARRIVAL_READABILITY + """,
per_path AS (SELECT path, max(landed_at) AS newest, max(CASE WHEN reason IS NULL THEN landed_at END) AS newest_ok
             FROM arr GROUP BY path)
SELECT a.path, a.landed_at, a.reason, coalesce(p.newest_ok > a.landed_at, false) AS superseded,
       a.landed_at = p.newest AS is_current
FROM arr a JOIN per_path p USING (path) WHERE a.reason IS NOT NULL
"""

MATCH_RESULT = "WITH " + CURRENT_DOCUMENTS + """,
o AS (SELECT id, doc->>'$.meta.created' AS meta_date, json_extract(doc, '$.info.outcome') AS oc FROM docs),
t AS (SELECT id, meta_date, oc->>'$.result' AS result, oc->>'$.winner' AS winner, oc->>'$.eliminator' AS eliminator,
             oc->>'$.bowl_out' AS bowl_out, json_extract(oc, '$.by') AS margin_j,
             list_min(json_keys(json_extract(oc, '$.by'))) AS type FROM o)
SELECT id, meta_date, type,
  CASE WHEN type = 'wickets' THEN winner || ' Won by ' || (margin_j->>('$.' || type))::INT::VARCHAR || ' ' || type
       WHEN type = 'runs' THEN winner || ' won by ' || (margin_j->>('$.' || type))::INT::VARCHAR || ' ' || type
       WHEN type IS NULL AND eliminator IS NOT NULL THEN 'match ' || result || ' and ' || eliminator || ' Eliminated from tournament'
       WHEN type IS NULL AND bowl_out IS NOT NULL THEN 'match ' || result || ' and in bowl out ' || bowl_out || ' won'
       ELSE result END AS result_by
FROM t
"""

TOSS_OUTCOMES = "WITH " + CURRENT_DOCUMENTS + SHARED_IDS + """,
m AS (SELECT doc->>'$.info.toss.winner' AS tw, doc->>'$.info.toss.decision' AS decision,
             doc->>'$.info.outcome.winner' AS mw
      FROM docs WHERE id NOT IN (SELECT id FROM shared))
SELECT decision, count(*)::BIGINT AS matches, count_if(tw = mw)::BIGINT AS toss_winner_won,
       count_if(tw = mw) / count(*) AS share
FROM m WHERE tw IS NOT NULL AND decision IS NOT NULL AND mw IS NOT NULL GROUP BY decision
"""

VENUE_FIRST_INNINGS = "WITH " + DELIVERY_ROWS + SHARED_IDS + """,
firsts AS (SELECT id, coalesce(sum(total), 0)::BIGINT AS runs FROM deliveries
           WHERE innings_no = 0 AND id NOT IN (SELECT id FROM shared) GROUP BY id),
v AS (SELECT f.id, f.runs, d.doc->>'$.info.venue' AS venue FROM firsts f LEFT JOIN docs d USING (id))
SELECT venue, count(*)::BIGINT AS innings, avg(runs)::DOUBLE AS avg_runs, max(runs)::BIGINT AS max_runs,
       min(runs)::BIGINT AS min_runs
FROM v GROUP BY venue
"""

TEAM_RESULTS_BY_YEAR = "WITH " + CURRENT_DOCUMENTS + SHARED_IDS + """,
m AS (SELECT id, year(try_strptime(doc->>'$.meta.created', '%Y-%m-%d'))::INT AS year,
             doc->>'$.info.teams[0]' AS t1, doc->>'$.info.teams[1]' AS t2,
             doc->>'$.info.outcome.winner' AS winner, doc->>'$.info.outcome.result' AS result
      FROM docs WHERE id NOT IN (SELECT id FROM shared)),
sides AS (SELECT DISTINCT id, year, winner, result, t1, t2, team
          FROM m, unnest([t1, t2]) AS u(team) WHERE team IS NOT NULL)
SELECT team, year, count(*)::BIGINT AS played,
       count_if(coalesce(winner = team, false))::BIGINT AS won,
       count_if(coalesce(winner <> team AND winner IN (t1, t2), false))::BIGINT AS lost,
       count_if(coalesce(result = 'tie', false))::BIGINT AS tied,
       count_if(coalesce(result = 'no result', false))::BIGINT AS no_result
FROM sides GROUP BY team, year
"""

# Batting figures, dismissals, orders and squads as reusable steps.
FIGURES = SHARED_IDS + """,
bat AS (
  SELECT id, meta_date, team, batter, sum(batter_runs)::BIGINT AS runs, (count(*) - count(wides))::BIGINT AS balls,
         count_if(coalesce(batter_runs = 4, false))::BIGINT AS fours, count_if(coalesce(batter_runs = 6, false))::BIGINT AS sixes
  FROM deliveries GROUP BY id, meta_date, team, batter
),
bat_sr AS (
  SELECT *, CASE WHEN balls = 0 THEN 0::DECIMAL(10,2)
                 ELSE ((((20000 * runs + balls) // (2 * balls)))::DECIMAL(18,0) / 100)::DECIMAL(10,2) END AS sr
  FROM bat
),
dis AS (
  SELECT id, team, wickets_player_out,
    CASE
      WHEN wickets_kind = 'caught' THEN 'c ' || fielders[1] || ' b ' || bowler
      WHEN wickets_kind = 'bowled' THEN 'b ' || bowler
      WHEN wickets_kind = 'lbw' THEN 'lbw ' || bowler
      WHEN wickets_kind = 'caught and bowled' THEN 'c&b ' || bowler
      WHEN wickets_kind = 'hit wicket' THEN 'hit wicket b ' || bowler
      WHEN wickets_kind IN ('retired out', 'retired not out', 'retired hurt', 'hit the ball twice',
                            'obstructing the field') THEN wickets_kind
      WHEN wickets_kind = 'stumped' THEN 'st ' || fielders[1] || ' b ' || bowler
      WHEN wickets_kind = 'run out' AND len(fielders) > 1 THEN 'run out (' || fielders[1] || ',' || fielders[2] || ')'
      WHEN wickets_kind = 'run out' AND len(fielders) = 1 THEN 'run out (' || fielders[1] || ')'
      ELSE wickets_kind
    END AS status
  FROM deliveries WHERE wickets IS NOT NULL
),
numbered AS (
  SELECT id, team, batter, row_number() OVER (PARTITION BY id, team ORDER BY over_no, ball, batter) AS rn FROM deliveries
),
border AS (
  SELECT id, team, batter, dense_rank() OVER (PARTITION BY id, team ORDER BY first_rn)::INT AS batter_order
  FROM (SELECT id, team, batter, min(rn) AS first_rn FROM numbered GROUP BY id, team, batter)
),
bsc AS (
  SELECT b.id, b.meta_date, b.team, b.batter, b.runs, b.balls, b.fours, b.sixes, b.sr, d.status
  FROM bat_sr b LEFT JOIN dis d ON d.id = b.id AND d.wickets_player_out = b.batter
),
bso AS (
  SELECT bsc.*, o.batter_order FROM bsc LEFT JOIN border o
    ON o.id = bsc.id AND o.team = bsc.team AND o.batter = bsc.batter
),
bowl AS (
  SELECT id, meta_date, team, bowler, count(DISTINCT over_no)::BIGINT AS overs, sum(total)::BIGINT AS runs,
         sum(wides)::BIGINT AS wd, sum(noballs)::BIGINT AS nb,
         count_if(coalesce(wickets_kind IN ('bowled', 'caught', 'stumped', 'caught and bowled', 'lbw'), false))::BIGINT AS w
  FROM deliveries GROUP BY id, meta_date, team, bowler
),
bwo AS (
  SELECT bowl.*, o.bowler_order FROM bowl LEFT JOIN (
    SELECT id, team, bowler, dense_rank() OVER (PARTITION BY id, team ORDER BY min(over_no))::INT AS bowler_order
    FROM deliveries GROUP BY id, team, bowler) o
  ON o.id = bowl.id AND o.team = bowl.team AND o.bowler = bowl.bowler
),
squad AS (
  SELECT id, k AS team, p.name AS player_name, p.pos - 1 AS squad_pos
  FROM docs, unnest(json_keys(json_extract(doc, '$.info.players'))) AS t(k),
       unnest(json_extract_string(json_extract(doc, '$.info.players."' || k || '"'), '$[*]')) WITH ORDINALITY AS p(name, pos)
),
registry AS (
  SELECT id, json_extract(doc, '$.info.registry.people') AS people FROM docs WHERE id NOT IN (SELECT id FROM shared)
),
register AS (SELECT person_id, min(name) AS name FROM people GROUP BY person_id)
"""

BATTER_ORDER = "WITH " + DELIVERY_ROWS + FIGURES + "SELECT id, team, batter, batter_order FROM border"

BATTING_SCORECARD = "WITH " + DELIVERY_ROWS + FIGURES + "SELECT * FROM bsc"

BATTING_SCORECARD_ORDERED = "WITH " + DELIVERY_ROWS + FIGURES + "SELECT * FROM bso"

BATTING_CARD = "WITH " + DELIVERY_ROWS + FIGURES + """
SELECT id, team, batter_order, batter, coalesce(status, 'Not Out') AS status, runs::VARCHAR AS runs,
       balls, fours, sixes, sr
FROM bso
"""

BOWLING_SCORE_ORDERED = "WITH " + DELIVERY_ROWS + FIGURES + "SELECT * FROM bwo"

BOWLING_CARD = "WITH " + DELIVERY_ROWS + FIGURES + """
SELECT id, team, bowler_order, bowler, overs, runs::VARCHAR AS runs, coalesce(wd, 0)::VARCHAR AS wd,
       coalesce(nb, 0)::VARCHAR AS nb, w
FROM bwo
"""

YET_TO_BAT = "WITH " + DELIVERY_ROWS + FIGURES + """
SELECT s.id, s.team, string_agg(s.player_name, ',' ORDER BY s.squad_pos, s.player_name) AS player_list
FROM squad s WHERE NOT EXISTS (
  SELECT 1 FROM bso b WHERE b.id = s.id AND b.team = s.team AND b.batter = s.player_name)
GROUP BY s.id, s.team
"""

SCORE_LINE = INNINGS_SCORE.replace("SELECT team, id, runs::VARCHAR || '-' || wk::VARCHAR AS sc_wicket,", "SELECT id, team, runs::VARCHAR || '-' || wk::VARCHAR || '(' ||").replace(
    "       CASE WHEN o = 19 AND b + 1 > 5 THEN '20' ELSE o::VARCHAR || '.' || (b + 1)::VARCHAR END AS over_status\nFROM last",
    "       CASE WHEN o = 19 AND b + 1 > 5 THEN '20' ELSE o::VARCHAR || '.' || (b + 1)::VARCHAR END || ')' AS score\nFROM last")

BATTING_TEAMS = "WITH " + DELIVERY_ROWS + "SELECT DISTINCT id, team FROM deliveries"

CAREER_BATTING = "WITH " + DELIVERY_ROWS + FIGURES + """,
rows AS (SELECT b.*, r.people->>('$."' || replace(b.batter, '"', '\\"') || '"') AS person_id
         FROM bat b JOIN registry r USING (id)),
agg AS (SELECT person_id, count(DISTINCT id)::BIGINT AS matches, count(*)::BIGINT AS innings,
               sum(runs)::BIGINT AS runs, sum(balls)::BIGINT AS balls, sum(fours)::BIGINT AS fours,
               sum(sixes)::BIGINT AS sixes, max(runs)::BIGINT AS highest,
               count_if(runs >= 50 AND runs < 100)::BIGINT AS fifties, count_if(runs >= 100)::BIGINT AS hundreds
        FROM rows WHERE person_id IS NOT NULL GROUP BY person_id)
SELECT a.person_id, g.name, matches, innings, runs, balls, fours, sixes, highest, fifties, hundreds,
       CASE WHEN coalesce(balls, 0) = 0 THEN 0::DECIMAL(10,2)
            ELSE ((((20000 * runs + balls) // (2 * balls)))::DECIMAL(18,0) / 100)::DECIMAL(10,2) END AS sr
FROM agg a LEFT JOIN register g USING (person_id)
"""

CAREER_BOWLING = "WITH " + DELIVERY_ROWS + FIGURES + """,
rows AS (SELECT b.*, r.people->>('$."' || replace(b.bowler, '"', '\\"') || '"') AS person_id
         FROM bowl b JOIN registry r USING (id)),
agg AS (SELECT person_id, count(DISTINCT id)::BIGINT AS matches, sum(overs)::BIGINT AS overs, sum(runs)::BIGINT AS runs,
               sum(w)::BIGINT AS wickets, sum(coalesce(wd, 0))::BIGINT AS wides, sum(coalesce(nb, 0))::BIGINT AS noballs,
               max(w)::BIGINT AS best_wickets
        FROM rows WHERE person_id IS NOT NULL GROUP BY person_id),
best AS (SELECT r.person_id, min(r.runs)::BIGINT AS best_runs FROM rows r JOIN agg a
           ON a.person_id = r.person_id AND r.w = a.best_wickets GROUP BY r.person_id)
SELECT a.person_id, g.name, matches, overs, runs, wickets, wides, noballs,
       CASE WHEN overs = 0 THEN NULL ELSE runs / overs END::DOUBLE AS economy, best_wickets, b.best_runs
FROM agg a LEFT JOIN register g USING (person_id) LEFT JOIN best b USING (person_id)
"""

BEST_BOWLING_FIGURES = "WITH " + DELIVERY_ROWS + FIGURES + """,
ev AS (SELECT DISTINCT id, doc->>'$.info.event.name' AS event_name FROM docs WHERE doc->>'$.info.event.name' IS NOT NULL),
rows AS (SELECT e.event_name, year(try_strptime(b.meta_date, '%Y-%m-%d'))::INT AS year, b.id, b.team, b.bowler, b.w, b.runs
         FROM bowl b JOIN ev e USING (id)),
ranked AS (SELECT *, rank() OVER (PARTITION BY event_name, year ORDER BY w DESC, runs ASC NULLS LAST)::INT AS rank FROM rows)
SELECT * FROM ranked WHERE rank <= 5
"""

EVENT_RUN_LEADERS = "WITH " + DELIVERY_ROWS + FIGURES + """,
ev AS (SELECT DISTINCT id, doc->>'$.info.event.name' AS event_name FROM docs WHERE doc->>'$.info.event.name' IS NOT NULL),
cand AS (SELECT e.event_name, year(try_strptime(b.meta_date, '%Y-%m-%d'))::INT AS year, b.team, b.batter,
                count(DISTINCT b.id)::BIGINT AS matches, sum(b.runs)::BIGINT AS runs, sum(b.balls)::BIGINT AS balls
         FROM bat b JOIN ev e USING (id) GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY event_name, year ORDER BY runs DESC NULLS LAST)::INT AS rank FROM cand)
SELECT * FROM ranked WHERE rank <= 5
"""

SQUAD_NAME_MISMATCHES = "WITH " + DELIVERY_ROWS + FIGURES + """,
used AS (SELECT id, batter AS name, 'batter' AS role FROM deliveries
         UNION ALL SELECT id, non_striker, 'non_striker' FROM deliveries
         UNION ALL SELECT id, bowler, 'bowler' FROM deliveries)
SELECT u.id, u.name, u.role, count(*)::BIGINT AS n FROM used u
WHERE u.name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM squad s WHERE s.id = u.id AND s.player_name = u.name)
GROUP BY u.id, u.name, u.role
"""

# Each path's newest readable arrival (unreadable uploads skipped), then the same delivery rows.
READABLE_DELIVERY_ROWS = DELIVERY_ROWS.replace(
    """    FROM match_files
  ) WHERE rn = 1""",
    """    FROM match_files
    WHERE trim(body, ' \t\n\r') <> '' AND json_valid(body)
      AND (json_type(body::JSON) = 'OBJECT'
           OR (json_type(body::JSON) = 'ARRAY'
               AND list_bool_and(list_transform(json_extract(body::JSON, '$[*]'), lambda x: json_type(x) = 'OBJECT'))))
  ) WHERE rn = 1""", 1)

STREAM_MATCH_FILES = "WITH " + READABLE_DELIVERY_ROWS + DELIVERIES[len("WITH " + DELIVERY_ROWS):]

INCREMENTAL_REFRESH = STREAM_MATCH_FILES

STREAM_INNINGS_SCORES = "WITH " + READABLE_DELIVERY_ROWS + """,
last AS (SELECT id, team, sum(total)::BIGINT AS runs, count(wickets)::BIGINT AS wickets,
                arg_max(over_no, over_no * 1000 + ball) AS o, arg_max(ball, over_no * 1000 + ball) AS b
         FROM deliveries GROUP BY id, team)
SELECT id, team, runs, wickets, runs::VARCHAR || '-' || wickets::VARCHAR AS sc_wicket,
       CASE WHEN o = 19 AND b + 1 > 5 THEN '20' ELSE o::VARCHAR || '.' || (b + 1)::VARCHAR END AS over_status
FROM last
"""

# Documents of the current files whose body is readable (unreadable current bodies give no documents).
READABLE_CURRENT_DOCUMENTS = ARRIVAL_READABILITY + """,
cur AS (
  SELECT m.path, m.landed_at, m.body FROM (
    SELECT path, landed_at, body, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) AS rn FROM match_files
  ) m JOIN arr a ON a.path = m.path AND a.landed_at = m.landed_at
  WHERE m.rn = 1 AND a.reason IS NULL
),
docs AS (
  SELECT path, landed_at, replace(path, '.json', '') AS id, d.doc, d.pos - 1 AS doc_no
  FROM (
    SELECT path, landed_at, CASE WHEN json_type(body::JSON) = 'ARRAY' THEN json_extract(body::JSON, '$[*]')
                                 ELSE [body::JSON] END AS ds
    FROM cur
  ), unnest(ds) WITH ORDINALITY AS d(doc, pos)
)
"""

# The most requested selection that names an event: the dashboard's default page.
DEFAULT_SELECTION = """,
pick AS (
  SELECT year, event_name, team1, team2 FROM (
    SELECT DISTINCT request_id, year, event_name, team1, team2 FROM scorecard_requests
  ) WHERE event_name IS NOT NULL
  GROUP BY ALL ORDER BY count(*) DESC, year DESC, event_name, team1, team2 LIMIT 1
)
"""

MATCH_EVENTS = "WITH " + CURRENT_DOCUMENTS + """
SELECT id, doc->>'$.meta.created' AS meta_date, doc->>'$.info.event.name' AS name, doc->>'$.info.event.stage' AS stage,
       doc->>'$.info.event.match_number' AS match_number, doc->>'$.info.event.group' AS event_group
FROM docs
"""

MATCH_OFFICIALS = "WITH " + CURRENT_DOCUMENTS + """
SELECT id, doc->>'$.meta.created' AS meta_date,
       doc->>'$.info.officials.reserve_umpires[0]' AS reserve_umpires,
       doc->>'$.info.officials.tv_umpires[0]' AS tv_umpires,
       CASE WHEN json_extract(doc, '$.info.officials.umpires') IS NULL THEN NULL
            ELSE json_extract_string(doc, '$.info.officials.umpires[*]') END AS umpires,
       doc->>'$.info.officials.match_referees[0]' AS match_referees
FROM docs
"""

MATCH_INFO = "WITH " + CURRENT_DOCUMENTS + """
SELECT id, doc->>'$.meta.created' AS meta_date, (doc->>'$.info.balls_per_over')::INT AS balls_per_over,
       doc->>'$.info.city' AS city,
       CASE WHEN json_extract(doc, '$.info.dates') IS NULL THEN NULL ELSE json_extract_string(doc, '$.info.dates[*]') END AS dates,
       doc->>'$.info.gender' AS gender, doc->>'$.info.match_type' AS match_type,
       doc->>'$.info.match_type_number' AS match_type_number, (doc->>'$.info.overs')::INT AS overs,
       CASE WHEN json_extract(doc, '$.info.player_of_match') IS NULL THEN NULL
            ELSE json_extract_string(doc, '$.info.player_of_match[*]') END AS player_of_match,
       doc->>'$.info.season' AS season, doc->>'$.info.team_type' AS team_type,
       doc->>'$.info.teams[0]' AS team1, doc->>'$.info.teams[1]' AS team2, doc->>'$.info.venue' AS venue
FROM docs
"""

CURRENT_STAGE_FILES = "WITH " + ARRIVAL_READABILITY + """,
newest AS (
  SELECT path, landed_at, body, count(DISTINCT landed_at) OVER (PARTITION BY path) AS arrivals,
         row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) AS rn
  FROM match_files
),
cur AS (SELECT n.*, a.reason FROM newest n JOIN arr a ON a.path = n.path AND a.landed_at = n.landed_at WHERE n.rn = 1)
SELECT path, replace(path, '.json', '') AS id, landed_at, arrivals::BIGINT AS arrivals, strlen(body)::BIGINT AS size_bytes,
       reason IS NULL AS readable,
       CASE WHEN reason IS NOT NULL THEN NULL
            WHEN json_type(body::JSON) = 'ARRAY' THEN json_array_length(body::JSON)::INT ELSE 1 END AS documents,
       CASE WHEN reason IS NOT NULL THEN NULL
            WHEN json_type(body::JSON) = 'ARRAY' THEN
              CASE WHEN json_type(json_extract(body::JSON, '$[0].meta.revision')) IN ('BIGINT', 'UBIGINT')
                   THEN (json_extract(body::JSON, '$[0].meta.revision'))::BIGINT END
            ELSE CASE WHEN json_type(json_extract(body::JSON, '$.meta.revision')) IN ('BIGINT', 'UBIGINT')
                      THEN (json_extract(body::JSON, '$.meta.revision'))::BIGINT END
       END AS revision
FROM cur
"""

LATE_ARRIVALS = "WITH " + READABLE_CURRENT_DOCUMENTS + """,
p AS (SELECT path, doc_no::INT AS doc_no, id, try_strptime(doc->>'$.info.dates[0]', '%Y-%m-%d')::DATE AS played,
             doc->>'$.meta.created' AS created, landed_at FROM docs)
SELECT path, doc_no, id, played, created, landed_at, date_diff('day', played, landed_at::DATE)::INT AS lag_days
FROM p WHERE played IS NOT NULL AND date_diff('day', played, landed_at::DATE) > 30
"""

MATCH_ID_COLLISIONS = "WITH " + READABLE_CURRENT_DOCUMENTS + """
SELECT id, count(*)::BIGINT AS documents, count(DISTINCT path)::BIGINT AS paths FROM docs GROUP BY id HAVING count(*) > 1
"""

INNINGS_ORDER = "WITH " + DELIVERY_ROWS + SHARED_IDS + """,
teams AS (SELECT id, team, min(innings_no) AS innings_no FROM deliveries GROUP BY id, team),
toss AS (SELECT id, doc->>'$.info.toss.winner' AS winner, doc->>'$.info.toss.decision' AS decision FROM docs)
SELECT t.id, t.team,
       CASE WHEN s.winner IS NOT NULL AND s.decision IS NOT NULL
            THEN CASE WHEN (t.team = s.winner) = (s.decision = 'bat') THEN 1 ELSE 2 END
            ELSE t.innings_no + 1 END::INT AS innings_order
FROM teams t LEFT JOIN toss s USING (id) WHERE t.id NOT IN (SELECT id FROM shared)
"""

EVENT_NAMES = "WITH " + CURRENT_DOCUMENTS + DEFAULT_SELECTION + """
SELECT DISTINCT doc->>'$.info.event.name' AS name FROM docs
WHERE year(try_strptime(doc->>'$.meta.created', '%Y-%m-%d')) = (SELECT year FROM pick)
"""

EVENT_FIXTURES = "WITH " + CURRENT_DOCUMENTS + DEFAULT_SELECTION + """,
ids AS (SELECT DISTINCT id FROM docs
        WHERE doc->>'$.info.event.name' = (SELECT event_name FROM pick)
          AND year(try_strptime(doc->>'$.meta.created', '%Y-%m-%d')) = (SELECT year FROM pick))
SELECT id, doc->>'$.info.teams[0]' AS team1, doc->>'$.info.teams[1]' AS team2 FROM docs WHERE id IN (SELECT id FROM ids)
"""

TEAM_OPTIONS = EVENT_FIXTURES.replace(
    "SELECT id, doc->>'$.info.teams[0]' AS team1, doc->>'$.info.teams[1]' AS team2 FROM docs WHERE id IN (SELECT id FROM ids)",
    """, fx AS (SELECT doc->>'$.info.teams[0]' AS team1, doc->>'$.info.teams[1]' AS team2 FROM docs WHERE id IN (SELECT id FROM ids))
SELECT DISTINCT 'team1' AS side, team1 AS team FROM fx
UNION ALL
SELECT DISTINCT 'team2' AS side, team2 AS team FROM fx""", 1)

PERSON_RESOLUTION = "WITH " + DELIVERY_ROWS + FIGURES + """,
names AS (SELECT id, player_name AS name, true AS in_squad FROM squad
          UNION ALL SELECT id, batter, false FROM deliveries
          UNION ALL SELECT id, non_striker, false FROM deliveries
          UNION ALL SELECT id, bowler, false FROM deliveries),
per AS (SELECT id, name, bool_or(in_squad) AS in_squad FROM names
        WHERE name IS NOT NULL AND id NOT IN (SELECT id FROM shared) GROUP BY id, name)
SELECT p.id, p.name, r.people->>('$."' || replace(p.name, '"', '\\"') || '"') AS person_id, p.in_squad,
       (r.people->>('$."' || replace(p.name, '"', '\\"') || '"')) IN (SELECT person_id FROM people) AS in_register
FROM per p LEFT JOIN registry r USING (id)
"""

# Per id of one document: teams, venue, result sentence, toss line and the score of each innings order.
HEADLINES = SHARED_IDS + """,
ml AS (
  SELECT id, doc->>'$.info.teams[0]' AS team1, doc->>'$.info.teams[1]' AS team2, doc->>'$.info.venue' AS venue,
         doc->>'$.info.outcome.result' AS result, doc->>'$.info.outcome.winner' AS winner,
         doc->>'$.info.outcome.eliminator' AS eliminator, doc->>'$.info.outcome.bowl_out' AS bowl_out,
         json_extract(doc, '$.info.outcome.by') AS margin_j,
         list_min(json_keys(json_extract(doc, '$.info.outcome.by'))) AS type,
         doc->>'$.info.toss.winner' AS toss_winner, doc->>'$.info.toss.decision' AS decision
  FROM docs WHERE id NOT IN (SELECT id FROM shared)
),
heads AS (
  SELECT id, team1, team2, venue, toss_winner, decision,
    CASE WHEN type = 'wickets' THEN winner || ' Won by ' || (margin_j->>('$.' || type))::INT::VARCHAR || ' ' || type
         WHEN type = 'runs' THEN winner || ' won by ' || (margin_j->>('$.' || type))::INT::VARCHAR || ' ' || type
         WHEN type IS NULL AND eliminator IS NOT NULL THEN 'match ' || result || ' and ' || eliminator || ' Eliminated from tournament'
         WHEN type IS NULL AND bowl_out IS NOT NULL THEN 'match ' || result || ' and in bowl out ' || bowl_out || ' won'
         ELSE result END AS result_by,
    'Toss: ' || toss_winner || ',elected ' || decision || ' first' AS toss_line
  FROM ml
),
lines AS (
  SELECT id, team, min(innings_no) AS innings_no,
         sum(total)::VARCHAR || '-' || count(wickets)::VARCHAR || '(' ||
         CASE WHEN arg_max(over_no, over_no * 1000 + ball) = 19 AND arg_max(ball, over_no * 1000 + ball) + 1 > 5 THEN '20'
              ELSE arg_max(over_no, over_no * 1000 + ball)::VARCHAR || '.' || (arg_max(ball, over_no * 1000 + ball) + 1)::VARCHAR
         END || ')' AS score
  FROM deliveries GROUP BY id, team
),
ordered AS (
  SELECT l.id, l.score,
         CASE WHEN h.toss_winner IS NOT NULL AND h.decision IS NOT NULL
              THEN CASE WHEN (l.team = h.toss_winner) = (h.decision = 'bat') THEN 1 ELSE 2 END
              ELSE l.innings_no + 1 END AS o
  FROM lines l JOIN heads h USING (id)
),
scores AS (
  SELECT id, max(CASE WHEN o = 1 THEN score END) AS first_score, max(CASE WHEN o = 2 THEN score END) AS second_score
  FROM ordered GROUP BY id
),
summary AS (
  SELECT h.id, h.team1, h.team2, h.venue, h.result_by, h.toss_line, s.first_score, s.second_score
  FROM heads h LEFT JOIN scores s USING (id)
)
"""

MATCH_SUMMARY = "WITH " + DELIVERY_ROWS + HEADLINES + "SELECT * FROM summary"

# Each distinct request with the lowest id its (year, event, ordered pair) selects.
RESOLVED_REQUESTS = """,
sel AS (SELECT id, year(try_strptime(doc->>'$.meta.created', '%Y-%m-%d'))::INT AS year,
               doc->>'$.info.event.name' AS name, doc->>'$.info.teams[0]' AS team1, doc->>'$.info.teams[1]' AS team2
        FROM docs),
fm AS (SELECT year, name, team1, team2, min(id) AS id FROM sel
       WHERE year IS NOT NULL AND name IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL
       GROUP BY year, name, team1, team2),
reqs AS (SELECT DISTINCT request_id, requested_at, year, event_name, team1, team2 FROM scorecard_requests),
resolved AS (
  SELECT r.request_id, r.requested_at, fm.id FROM reqs r LEFT JOIN fm
    ON fm.year = r.year AND fm.name = r.event_name AND fm.team1 = r.team1 AND fm.team2 = r.team2
)
"""

SERVE_SCORECARD_REQUESTS = "WITH " + DELIVERY_ROWS + HEADLINES + RESOLVED_REQUESTS + """
SELECT r.request_id, r.requested_at, r.id, s.result_by, s.toss_line, s.first_score, s.second_score
FROM resolved r LEFT JOIN summary s USING (id)
"""

POPULAR_SCORECARDS = "WITH " + CURRENT_DOCUMENTS + RESOLVED_REQUESTS + """,
cand AS (SELECT requested_at::DATE AS day, id, count(*)::BIGINT AS requests FROM resolved WHERE id IS NOT NULL
         GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY day ORDER BY requests DESC)::INT AS rank FROM cand)
SELECT day, id, requests, rank FROM ranked WHERE rank <= 3
"""

RAW_INFO = "WITH " + CURRENT_DOCUMENTS + """
SELECT id, doc->>'$.meta.created' AS match_date, CAST(json_extract(doc, '$.info') AS VARCHAR) AS info FROM docs
"""

RAW_INNINGS = "WITH " + CURRENT_DOCUMENTS + """
SELECT id, doc->>'$.meta.created' AS match_date, CAST(json_extract(doc, '$.innings') AS VARCHAR) AS innings FROM docs
"""

# The delivery rows of the match the default page opens (or of the lowest id when it opens none).
MATCH_LOOKUP = "WITH " + DELIVERY_ROWS + DEFAULT_SELECTION + """,
sel AS (SELECT id, year(try_strptime(doc->>'$.meta.created', '%Y-%m-%d'))::INT AS year,
               doc->>'$.info.event.name' AS name, doc->>'$.info.teams[0]' AS team1, doc->>'$.info.teams[1]' AS team2
        FROM docs),
chosen AS (
  SELECT coalesce(
    (SELECT min(s.id) FROM sel s, pick p
      WHERE s.year = p.year AND s.name = p.event_name AND s.team1 = p.team1 AND s.team2 = p.team2),
    (SELECT min(id) FROM docs)) AS id
)
SELECT id, meta_date, team, innings_no, over_no, ball, batter, bowler, non_striker, batter_runs, extras, total,
       wickets, wickets_kind, wickets_player_out, legbyes, noballs, wides, fielders
FROM deliveries WHERE id = (SELECT id FROM chosen)
"""

BY_QUERY: dict[str, str] = {
    "file_match_id": FILE_MATCH_ID,
    "deliveries": DELIVERIES,
    "deliveries_per_over": DELIVERIES_PER_OVER,
    "wicket_kinds": WICKET_KINDS,
    "innings_totals": INNINGS_TOTALS,
    "innings_overs_started": INNINGS_OVERS_STARTED,
    "batting_score": BATTING_SCORE,
    "bowling_score": BOWLING_SCORE,
    "dismissals": DISMISSALS,
    "overs_status": OVERS_STATUS,
    "innings_score": INNINGS_SCORE,
    "extras_summary": EXTRAS_SUMMARY,
    "fall_of_wickets": FALL_OF_WICKETS,
    "bowler_order": BOWLER_ORDER,
    "powerplay_scores": POWERPLAY_SCORES,
    "over_progression": OVER_PROGRESSION,
    "match_toss": MATCH_TOSS,
    "toss_line": TOSS_LINE,
    "squads": SQUADS,
    "event_years": EVENT_YEARS,
    "find_match": FIND_FIXTURE,
    "resolve_scorecard_requests": RESOLVE_SCORECARD_REQUESTS,
    "dismissal_kind_counts": DISMISSAL_KIND_COUNTS,
    "delivery_integrity_violations": DELIVERY_INTEGRITY_VIOLATIONS,
    "innings_reconciliation": INNINGS_RECONCILIATION,
    "top_team_totals": TOP_TEAM_TOTALS,
    "partnerships": PARTNERSHIPS,
    "head_to_head": HEAD_TO_HEAD,
    "umpire_appearances": UMPIRE_APPEARANCES,
    "player_of_match_awards": PLAYER_OF_MATCH_AWARDS,
    "quarantine_bad_files": QUARANTINE_BAD_FILES,
    "match_result": MATCH_RESULT,
    "toss_outcomes": TOSS_OUTCOMES,
    "venue_first_innings": VENUE_FIRST_INNINGS,
    "team_results_by_year": TEAM_RESULTS_BY_YEAR,
    "batter_order": BATTER_ORDER,
    "batting_scorecard": BATTING_SCORECARD,
    "batting_scorecard_ordered": BATTING_SCORECARD_ORDERED,
    "batting_card": BATTING_CARD,
    "bowling_score_ordered": BOWLING_SCORE_ORDERED,
    "bowling_card": BOWLING_CARD,
    "yet_to_bat": YET_TO_BAT,
    "score_line": SCORE_LINE,
    "batting_teams": BATTING_TEAMS,
    "career_batting": CAREER_BATTING,
    "career_bowling": CAREER_BOWLING,
    "best_bowling_figures": BEST_BOWLING_FIGURES,
    "event_run_leaders": EVENT_RUN_LEADERS,
    "squad_name_mismatches": SQUAD_NAME_MISMATCHES,
    "stream_match_files": STREAM_MATCH_FILES,
    "stream_innings_scores": STREAM_INNINGS_SCORES,
    "incremental_refresh": INCREMENTAL_REFRESH,
    "match_events": MATCH_EVENTS,
    "match_officials": MATCH_OFFICIALS,
    "match_info": MATCH_INFO,
    "current_stage_files": CURRENT_STAGE_FILES,
    "late_arrivals": LATE_ARRIVALS,
    "match_id_collisions": MATCH_ID_COLLISIONS,
    "innings_order": INNINGS_ORDER,
    "event_names": EVENT_NAMES,
    "event_fixtures": EVENT_FIXTURES,
    "team_options": TEAM_OPTIONS,
    "person_resolution": PERSON_RESOLUTION,
    "match_summary": MATCH_SUMMARY,
    "serve_scorecard_requests": SERVE_SCORECARD_REQUESTS,
    "popular_scorecards": POPULAR_SCORECARDS,
    "raw_info": RAW_INFO,
    "raw_innings": RAW_INNINGS,
    "match_lookup": MATCH_LOOKUP,
}
