"""Reference SQL (DuckDB dialect) for the jobs, over the landed tables as views.

Each ``*_SQL`` constant states what one job returns, written independently of
the Spark code so the tests can compare the two. The shared building blocks
below mirror the stored tables; the crosswalk-joined picks and the scored
picks are materialised CTEs, which keeps DuckDB from joining picks to stats on
the gameweek alone.
"""

from __future__ import annotations

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
STRIP = r"^\s+|\s+$"

COUNTED = """
counted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id, team_id, gw
                                 ORDER BY batch DESC, fetched_at DESC, doc_id DESC) AS rn
    FROM pick_docs) WHERE rn = 1
)"""

PICKS = COUNTED + """,
slots AS (
  SELECT c.league_id, c.team_id, c.gw, p.element, p.position,
         coalesce(list_contains(list_transform(c.subs, lambda s: s.element_in), p.element), false) AS sub_in,
         coalesce(list_contains(list_transform(c.subs, lambda s: s.element_out), p.element), false) AS sub_out
  FROM counted c, unnest(c.picks) AS t(p)
  WHERE p.element IS NOT NULL
),
picks AS (
  SELECT league_id, team_id, gw, element, min(position) AS position,
         coalesce(min(position) <= 11, false) AS played,
         bool_or(sub_in) AS sub_in, bool_or(sub_out) AS sub_out
  FROM slots GROUP BY league_id, team_id, gw, element
)"""

STATS = f"""
top_batch AS (SELECT gw, max(batch) AS batch FROM live_stats GROUP BY gw),
stat_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.id, l.gw ORDER BY l.fetched_at DESC, l.fetch_id DESC) AS rn
    FROM live_stats l JOIN top_batch b ON l.gw = b.gw AND l.batch = b.batch) WHERE rn = 1
),
stats AS (
  SELECT id, gw,
         stats.total_points AS stats_total_points, stats.minutes AS stats_minutes,
         stats.goals_scored AS stats_goals_scored, stats.assists AS stats_assists,
         stats.clean_sheets AS stats_clean_sheets, stats.bonus AS stats_bonus,
         CASE WHEN regexp_matches(regexp_replace(stats.rating, '{STRIP}', '', 'g'), '{DECIMAL}')
              THEN CAST(regexp_replace(stats.rating, '{STRIP}', '', 'g') AS DOUBLE) END AS stats_rating,
         stats.featured AS stats_featured
  FROM stat_lines
)"""

PLAYERS = """
draft_info AS (
  SELECT id, first_name, second_name, web_name, draft_rank, element_type, team FROM draft_players
  WHERE snapshot_id = (SELECT snapshot_id FROM draft_players ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1)
),
fantasy_info AS (
  SELECT id, first_name, second_name, web_name, element_type, team FROM fantasy_players
  WHERE snapshot_id = (SELECT snapshot_id FROM fantasy_players ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1)
),
crosswalk AS (
  SELECT d.id AS draft_id, f.id AS fantasy_id, d.draft_rank, d.first_name, d.second_name, d.web_name,
         d.element_type, d.team
  FROM draft_info d JOIN fantasy_info f
    ON d.first_name IS NOT DISTINCT FROM f.first_name AND d.second_name IS NOT DISTINCT FROM f.second_name
   AND d.web_name IS NOT DISTINCT FROM f.web_name AND d.element_type IS NOT DISTINCT FROM f.element_type
   AND d.team IS NOT DISTINCT FROM f.team
)"""

CALENDAR = """
calendar AS (
  SELECT id, CAST(deadline_time AS TIMESTAMPTZ) AS deadline_time, finished,
         strftime(timezone('UTC', CAST(deadline_time AS TIMESTAMPTZ)), '%B') AS month
  FROM deadline_feed
  WHERE snapshot_id = (SELECT snapshot_id FROM deadline_feed ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1)
)"""

SCORED = (
    PICKS
    + ","
    + STATS
    + ","
    + PLAYERS
    + ","
    + CALENDAR
    + """,
picked AS MATERIALIZED (
  SELECT p.league_id, p.team_id, p.gw, p.element, x.fantasy_id, p.position, p.played, x.web_name, x.draft_rank
  FROM picks p JOIN crosswalk x ON p.element = x.draft_id
),
scored AS MATERIALIZED (
  SELECT k.league_id, k.team_id, k.gw, k.element, k.fantasy_id, k.position, k.played, k.web_name, k.draft_rank,
         c.month, CAST(coalesce(s.stats_total_points, 0) AS BIGINT) AS points,
         s.stats_minutes, s.stats_goals_scored, s.stats_assists, s.stats_clean_sheets, s.stats_bonus,
         s.stats_rating, s.stats_featured
  FROM picked k JOIN stats s ON s.id = k.fantasy_id AND s.gw = k.gw JOIN calendar c ON c.id = k.gw
)"""
)

STANDINGS = (
    SCORED
    + """,
running AS (
  SELECT *, CAST(sum(points) OVER (PARTITION BY league_id, team_id, element, month ORDER BY gw, fantasy_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS player_cum_pts
  FROM scored
),
top AS (
  SELECT league_id, team_id, gw, web_name AS month_top_scorer, player_cum_pts FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id, team_id, gw
                                 ORDER BY player_cum_pts DESC, draft_rank ASC NULLS LAST, element, fantasy_id) AS rn
    FROM running) WHERE rn = 1
),
team_points AS (
  SELECT league_id, team_id, gw, month, CAST(sum(points) AS BIGINT) AS points
  FROM scored WHERE played GROUP BY league_id, team_id, gw, month
),
totals AS (
  SELECT *,
    CAST(sum(points) OVER (PARTITION BY league_id, team_id ORDER BY gw
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS overall_points,
    CAST(sum(points) OVER (PARTITION BY league_id, team_id, month ORDER BY gw
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_pts_month
  FROM team_points
),
ranked AS (
  SELECT *, max(cum_pts_month) OVER (PARTITION BY league_id, team_id, month) AS eom_pts,
         CAST(row_number() OVER (PARTITION BY league_id, gw ORDER BY overall_points DESC, team_id) AS INTEGER)
           AS overall_rank
  FROM totals
),
standings AS MATERIALIZED (
  SELECT r.league_id, r.team_id, r.gw, r.month, r.points, r.overall_points, r.overall_rank, r.cum_pts_month,
         r.eom_pts,
         CAST(row_number() OVER (PARTITION BY r.league_id, r.gw ORDER BY r.cum_pts_month DESC, r.overall_rank)
              AS INTEGER) AS monthly_rank,
         t.month_top_scorer, t.player_cum_pts
  FROM ranked r LEFT JOIN top t ON t.league_id = r.league_id AND t.team_id = r.team_id AND t.gw = r.gw
),
managers AS (SELECT league_id, team_id, manager FROM league_teams),
monthly_tables AS (
  SELECT s.league_id, s.month, s.monthly_rank AS pos, s.team_id,
         coalesce(m.manager, CAST(s.team_id AS VARCHAR)) AS manager,
         s.eom_pts AS monthly_points, s.month_top_scorer AS top_scorer, s.player_cum_pts AS points
  FROM standings s
  JOIN (SELECT league_id, month, max(gw) AS gw FROM standings GROUP BY league_id, month) l
    ON l.league_id = s.league_id AND l.month = s.month AND l.gw = s.gw
  LEFT JOIN managers m ON m.team_id = s.team_id
),
months AS (
  SELECT CAST(row_number() OVER (ORDER BY first_gw DESC) AS INTEGER) AS ord, month, first_gw, last_gw
  FROM (SELECT month, min(gw) AS first_gw, max(gw) AS last_gw FROM scored GROUP BY month)
)"""
)


def _q(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"


LOAD_PLAYER_PICKS_SQL = _q(PICKS, "SELECT * FROM picks")
LOAD_PLAYER_STATS_SQL = _q(STATS, "SELECT * FROM stats")
LOAD_DRAFT_PLAYERS_SQL = _q(PLAYERS, "SELECT * FROM draft_info")
LOAD_FANTASY_PLAYERS_SQL = _q(PLAYERS, "SELECT * FROM fantasy_info")
LOAD_DEADLINES_SQL = _q(CALENDAR, "SELECT * FROM calendar")
LOAD_MANAGERS_SQL = "SELECT league_id, team_id, manager FROM league_teams"

LOAD_ROW_COUNTS_SQL = _q(
    PICKS + "," + STATS + "," + PLAYERS + "," + CALENDAR,
    """
SELECT 'player_stats' AS table_name, gw, count(*) AS rows FROM stats GROUP BY gw
UNION ALL SELECT 'player_picks', gw, count(*) FROM picks GROUP BY gw
UNION ALL SELECT 'draft_player_info', NULL, count(*) FROM draft_info HAVING count(*) > 0
UNION ALL SELECT 'fantasy_player_info', NULL, count(*) FROM fantasy_info HAVING count(*) > 0
UNION ALL SELECT 'deadlines', NULL, count(*) FROM calendar HAVING count(*) > 0
UNION ALL SELECT 'managers', NULL, count(*) FROM league_teams HAVING count(*) > 0
""",
)

LATEST_DOCUMENT_VERSIONS_SQL = _q(
    COUNTED,
    """
SELECT c.league_id, c.team_id, c.gw, c.doc_id, c.batch, c.fetched_at, v.versions, v.landings
FROM counted c JOIN (
  SELECT league_id, team_id, gw, count(DISTINCT doc_id) AS versions, count(*) AS landings
  FROM pick_docs GROUP BY league_id, team_id, gw) v
  ON v.league_id = c.league_id AND v.team_id = c.team_id AND v.gw = c.gw
""",
)

PLAYER_CROSSWALK_SQL = _q(PLAYERS, "SELECT * FROM crosswalk")

CROSSWALK_GAPS_SQL = _q(
    PLAYERS,
    """
SELECT d.id AS draft_id, d.web_name, coalesce(m.matches, 0) AS matches,
       (d.first_name IS NULL OR d.second_name IS NULL OR d.web_name IS NULL
        OR d.element_type IS NULL OR d.team IS NULL) AS null_key
FROM draft_info d LEFT JOIN (SELECT draft_id, count(*) AS matches FROM crosswalk GROUP BY draft_id) m
  ON m.draft_id = d.id
WHERE coalesce(m.matches, 0) <> 1
""",
)

SCORED_PICKS_SQL = _q(SCORED, "SELECT * FROM scored")

PLAYER_GAMEWEEKS_SQL = _q(
    STATS + "," + PLAYERS + "," + CALENDAR,
    """
SELECT s.id AS fantasy_id, s.gw, c.month, x.draft_id, x.web_name, x.draft_rank, s.stats_total_points,
       s.stats_minutes, s.stats_goals_scored, s.stats_assists, s.stats_clean_sheets, s.stats_bonus,
       s.stats_rating, s.stats_featured
FROM stats s JOIN calendar c ON c.id = s.gw LEFT JOIN crosswalk x ON x.fantasy_id = s.id
""",
)

TEAM_GW_POINTS_SQL = _q(
    SCORED,
    """
SELECT league_id, team_id, gw, month, CAST(sum(points) AS BIGINT) AS points
FROM scored WHERE played GROUP BY league_id, team_id, gw, month
""",
)

STANDINGS_SQL = _q(STANDINGS, "SELECT * FROM standings")

MONTHLY_TABLES_ALL_MONTHS_SQL = _q(STANDINGS, "SELECT * FROM monthly_tables")

MONTH_WINNERS_SQL = _q(
    STANDINGS, "SELECT league_id, month, team_id, manager, monthly_points FROM monthly_tables WHERE pos = 1"
)

DEFAULT_MONTHLY_TABLE_SQL = _q(
    STANDINGS,
    """
SELECT month, league_id, pos, team_id, manager, monthly_points, top_scorer, points
FROM monthly_tables WHERE month = (SELECT month FROM months WHERE ord = 1)
""",
)

MONTHLY_TABLE_SQL = _q(
    STANDINGS,
    """
SELECT league_id, pos, team_id, manager, monthly_points, top_scorer, points
FROM monthly_tables WHERE month = (SELECT month FROM months WHERE ord = 1)
""",
)

LATEST_STANDINGS_SQL = _q(
    STANDINGS,
    """
SELECT s.league_id, s.gw, s.overall_rank AS pos, s.team_id,
       coalesce(m.manager, CAST(s.team_id AS VARCHAR)) AS manager, s.overall_points
FROM standings s
JOIN (SELECT league_id, max(gw) AS gw FROM standings GROUP BY league_id) l ON l.league_id = s.league_id AND l.gw = s.gw
LEFT JOIN managers m ON m.team_id = s.team_id
""",
)

MONTH_LIST_SQL = _q(STANDINGS, "SELECT * FROM months")

TEAM_MONTH_PEAK_SQL = _q(
    STANDINGS,
    """
SELECT league_id, team_id, month, count(*) AS weeks, max(gw) AS last_gw, max(cum_pts_month) AS peak_pts,
       arg_max(cum_pts_month, gw) AS final_pts
FROM standings GROUP BY league_id, team_id, month
""",
)

_TOP_SCORERS = """
SELECT p.league_id, {month_col} CAST(p.pos AS INTEGER) AS pos, p.team_id, p.element,
       coalesce(m.manager, CAST(p.team_id AS VARCHAR)) AS manager, p.player, p.points
FROM (
  SELECT *, row_number() OVER (PARTITION BY league_id {month_part}
                               ORDER BY points DESC, draft_rank ASC NULLS LAST, team_id, element) AS pos
  FROM (
    SELECT league_id, {month_col} team_id, element, CAST(sum(points) AS BIGINT) AS points,
           min(web_name) AS player, min(draft_rank) AS draft_rank
    FROM scored WHERE team_id IN (SELECT team_id FROM league_teams)
    GROUP BY league_id, {month_col} team_id, element)
) p LEFT JOIN managers m ON m.team_id = p.team_id
WHERE p.pos <= 5
"""

TOP_SCORERS_SQL = _q(STANDINGS, _TOP_SCORERS.format(month_col="", month_part=""))
TOP_SCORERS_BY_MONTH_SQL = _q(STANDINGS, _TOP_SCORERS.format(month_col="month,", month_part=", month"))

FORM_GUIDE_SQL = _q(
    STANDINGS,
    """
SELECT p.league_id, CAST(p.pos AS INTEGER) AS pos, p.team_id, p.element, p.player,
       coalesce(m.manager, CAST(p.team_id AS VARCHAR)) AS manager, p.value
FROM (
  SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY value DESC, element, team_id) AS pos
  FROM (
    SELECT league_id, team_id, element, sum(CAST(points AS DOUBLE)) AS value, min(web_name) AS player
    FROM scored GROUP BY league_id, team_id, element)
) p LEFT JOIN managers m ON m.team_id = p.team_id
WHERE p.pos <= 10
""",
)

STAT_LEADERS_SQL = _q(
    STATS + "," + PLAYERS + "," + CALENDAR,
    """
SELECT CAST(row_number() OVER (ORDER BY value DESC, fantasy_id) AS INTEGER) AS pos, fantasy_id, player, value
FROM (
  SELECT s.id AS fantasy_id, min(x.web_name) AS player,
         sum(coalesce(CAST(s.stats_total_points AS DOUBLE), 0)) AS value
  FROM stats s JOIN calendar c ON c.id = s.gw LEFT JOIN crosswalk x ON x.fantasy_id = s.id
  GROUP BY s.id)
ORDER BY value DESC, fantasy_id LIMIT 10
""",
)

OWNED_PLAYER_TOTALS_SQL = _q(
    STANDINGS,
    """
SELECT t.league_id, t.team_id, t.element, coalesce(m.manager, CAST(t.team_id AS VARCHAR)) AS manager, t.player,
       t.weeks, t.points, t.stats_minutes, t.stats_goals_scored, t.stats_assists, t.stats_clean_sheets,
       t.stats_bonus, t.stats_rating, t.stats_featured
FROM (
  SELECT league_id, team_id, element, min(web_name) AS player, count(*) AS weeks,
         CAST(sum(points) AS BIGINT) AS points,
         CAST(coalesce(sum(stats_minutes), 0) AS BIGINT) AS stats_minutes,
         CAST(coalesce(sum(stats_goals_scored), 0) AS BIGINT) AS stats_goals_scored,
         CAST(coalesce(sum(stats_assists), 0) AS BIGINT) AS stats_assists,
         CAST(coalesce(sum(stats_clean_sheets), 0) AS BIGINT) AS stats_clean_sheets,
         CAST(coalesce(sum(stats_bonus), 0) AS BIGINT) AS stats_bonus,
         coalesce(sum(stats_rating), 0.0) AS stats_rating,
         CAST(count(*) FILTER (WHERE stats_featured) AS BIGINT) AS stats_featured
  FROM scored GROUP BY league_id, team_id, element) t
LEFT JOIN managers m ON m.team_id = t.team_id
""",
)

_PLAYER_GW = (
    STATS
    + ","
    + PLAYERS
    + ","
    + CALENDAR
    + """,
gws AS (
  SELECT s.*, s.id AS fantasy_id, c.month, x.web_name
  FROM stats s JOIN calendar c ON c.id = s.gw LEFT JOIN crosswalk x ON x.fantasy_id = s.id
)"""
)

PLAYER_TOTALS_SQL = _q(
    _PLAYER_GW,
    """
SELECT fantasy_id, min(web_name) AS player, count(*) AS gameweeks,
       CAST(coalesce(sum(stats_total_points), 0) AS BIGINT) AS stats_total_points,
       CAST(coalesce(sum(stats_minutes), 0) AS BIGINT) AS stats_minutes,
       CAST(coalesce(sum(stats_goals_scored), 0) AS BIGINT) AS stats_goals_scored,
       CAST(coalesce(sum(stats_assists), 0) AS BIGINT) AS stats_assists,
       CAST(coalesce(sum(stats_clean_sheets), 0) AS BIGINT) AS stats_clean_sheets,
       CAST(coalesce(sum(stats_bonus), 0) AS BIGINT) AS stats_bonus,
       coalesce(sum(stats_rating), 0.0) AS stats_rating,
       CAST(count(*) FILTER (WHERE stats_featured) AS BIGINT) AS stats_featured
FROM gws GROUP BY fantasy_id
""",
)

PLAYER_MONTH_TOTALS_SQL = _q(
    _PLAYER_GW,
    """
SELECT fantasy_id, month, min(web_name) AS player, count(*) AS gameweeks,
       CAST(coalesce(sum(stats_total_points), 0) AS BIGINT) AS points
FROM gws GROUP BY fantasy_id, month
""",
)

GW_BOUNDS_SQL = _q(STATS, "SELECT min(gw) AS min_gw, max(gw) AS max_gw, count(DISTINCT gw) AS gameweeks FROM stats")

PLAYER_MONTH_RUNNING_SQL = _q(
    STANDINGS,
    "SELECT league_id, team_id, gw, element, fantasy_id, month, web_name, points, player_cum_pts FROM running",
)

SQUAD_POINTS_BREAKDOWN_SQL = _q(
    STANDINGS,
    """
SELECT s.league_id, s.team_id, s.gw, s.starter_points, s.bench_points, s.starters, s.bench,
       coalesce(p.subs_in, 0) AS subs_in, coalesce(p.subs_out, 0) AS subs_out
FROM (
  SELECT league_id, team_id, gw,
         CAST(coalesce(sum(points) FILTER (WHERE played), 0) AS BIGINT) AS starter_points,
         CAST(coalesce(sum(points) FILTER (WHERE NOT played), 0) AS BIGINT) AS bench_points,
         count(*) FILTER (WHERE played) AS starters, count(*) FILTER (WHERE NOT played) AS bench
  FROM scored GROUP BY league_id, team_id, gw) s
LEFT JOIN (
  SELECT league_id, team_id, gw, count(*) FILTER (WHERE sub_in) AS subs_in, count(*) FILTER (WHERE sub_out) AS subs_out
  FROM picks GROUP BY league_id, team_id, gw) p
  ON p.league_id = s.league_id AND p.team_id = s.team_id AND p.gw = s.gw
""",
)

UNSCORED_PICKS_SQL = _q(
    SCORED,
    """
SELECT p.league_id, p.team_id, p.gw, p.element, p.played,
       CASE WHEN NOT EXISTS (SELECT 1 FROM crosswalk x WHERE x.draft_id = p.element) THEN 'no_crosswalk'
            WHEN NOT EXISTS (SELECT 1 FROM crosswalk x JOIN stats s ON s.id = x.fantasy_id
                             WHERE x.draft_id = p.element AND s.gw = p.gw) THEN 'no_stats'
            WHEN NOT EXISTS (SELECT 1 FROM calendar c WHERE c.id = p.gw) THEN 'no_calendar' END AS reason
FROM picks p
WHERE NOT EXISTS (SELECT 1 FROM scored s WHERE s.league_id = p.league_id AND s.team_id = p.team_id
                  AND s.gw = p.gw AND s.element = p.element)
""",
)

PLAYER_OWNERSHIP_SQL = _q(
    PICKS,
    """
SELECT league_id, gw, element, count(DISTINCT team_id) AS teams,
       count(DISTINCT team_id) FILTER (WHERE played) AS starters
FROM picks GROUP BY league_id, gw, element
""",
)

CALENDAR_PROGRESS_SQL = """
SELECT snapshot_id, fetched_at,
       max(id) FILTER (WHERE finished) AS last_finished,
       min(id) FILTER (WHERE NOT finished) AS first_unfinished,
       arg_min(CAST(deadline_time AS TIMESTAMPTZ), id) FILTER (WHERE NOT finished) AS next_deadline
FROM deadline_feed GROUP BY snapshot_id, fetched_at
"""

CURRENT_GAMEWEEK_SQL = """
SELECT fetch_id, fetched_at, current_event FROM game_state
ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
"""

MISSING_DOCUMENTS_SQL = """
WITH hi AS (SELECT current_event AS hi FROM game_state ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
SELECT t.league_id, t.team_id, CAST(g.gw AS INTEGER) AS gw
FROM league_teams t, hi, range(1, coalesce(hi.hi, 0) + 1) AS g(gw)
WHERE NOT EXISTS (SELECT 1 FROM pick_docs d WHERE d.league_id = t.league_id AND d.team_id = t.team_id AND d.gw = g.gw)
"""

VALIDATE_LIVE_STATS_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (fetch_id, id) * FROM live_stats),
known AS (SELECT DISTINCT id FROM fantasy_players)
SELECT fetch_id, id, gw, batch, 'bad_rating' AS problem, stats.rating AS rating FROM lines
WHERE stats.rating IS NOT NULL
  AND NOT regexp_matches(regexp_replace(stats.rating, '{STRIP}', '', 'g'), '{DECIMAL}')
UNION ALL
SELECT fetch_id, id, gw, batch, 'null_points', stats.rating FROM lines WHERE stats.total_points IS NULL
UNION ALL
SELECT fetch_id, id, gw, batch, 'unknown_player', stats.rating FROM lines WHERE id NOT IN (SELECT id FROM known)
"""

VALIDATE_PICK_DOCS_SQL = """
WITH docs AS (SELECT DISTINCT ON (doc_id) * FROM pick_docs),
known AS (SELECT DISTINCT id FROM draft_players),
elements AS (SELECT d.doc_id, p.element, p.position FROM docs d, unnest(d.picks) AS t(p))
SELECT doc_id, league_id, team_id, gw, batch, 'null_picks' AS problem FROM docs WHERE picks IS NULL
UNION ALL SELECT doc_id, league_id, team_id, gw, batch, 'empty_picks' FROM docs WHERE len(picks) = 0
UNION ALL SELECT doc_id, league_id, team_id, gw, batch, 'null_element' FROM docs
  WHERE doc_id IN (SELECT doc_id FROM elements WHERE element IS NULL)
UNION ALL SELECT doc_id, league_id, team_id, gw, batch, 'repeated_element' FROM docs
  WHERE doc_id IN (SELECT doc_id FROM elements WHERE element IS NOT NULL
                   GROUP BY doc_id, element HAVING count(*) > 1)
UNION ALL SELECT doc_id, league_id, team_id, gw, batch, 'unknown_element' FROM docs
  WHERE doc_id IN (SELECT doc_id FROM elements WHERE element IS NOT NULL AND element NOT IN (SELECT id FROM known))
UNION ALL SELECT doc_id, league_id, team_id, gw, batch, 'null_position' FROM docs
  WHERE doc_id IN (SELECT doc_id FROM elements WHERE position IS NULL)
UNION ALL SELECT doc_id, league_id, team_id, gw, batch, 'sub_missing_key' FROM docs
  WHERE len(list_filter(subs, lambda s: s.element_in IS NULL OR s.element_out IS NULL)) > 0
"""

DEADLINE_CHANGES_SQL = """
WITH snaps AS (
  SELECT snapshot_id, fetched_at, lag(snapshot_id) OVER (ORDER BY fetched_at, snapshot_id) AS prev_id
  FROM (SELECT DISTINCT snapshot_id, fetched_at FROM deadline_feed)
),
rows AS (SELECT snapshot_id, id AS gw, CAST(deadline_time AS TIMESTAMPTZ) AS deadline, finished FROM deadline_feed)
SELECT s.snapshot_id, s.fetched_at, c.gw, p.deadline AS old_deadline, c.deadline AS new_deadline,
       p.finished AS old_finished, c.finished AS new_finished
FROM snaps s JOIN rows c ON c.snapshot_id = s.snapshot_id JOIN rows p ON p.snapshot_id = s.prev_id AND p.gw = c.gw
WHERE c.deadline IS DISTINCT FROM p.deadline OR c.finished IS DISTINCT FROM p.finished
"""

STATS_RESTATEMENT_CHANGES_SQL = """
WITH lines AS (
  SELECT gw, batch, id, arg_max(stats.total_points, (fetched_at, fetch_id)) AS points
  FROM live_stats GROUP BY gw, batch, id
),
batches AS (
  SELECT * FROM (
    SELECT gw, batch, lag(batch) OVER (PARTITION BY gw ORDER BY batch) AS prev_batch
    FROM (SELECT DISTINCT gw, batch FROM lines))
  WHERE prev_batch IS NOT NULL
),
cur AS (SELECT b.gw, b.batch, l.id, l.points FROM batches b JOIN lines l ON l.gw = b.gw AND l.batch = b.batch),
prev AS (SELECT b.gw, b.batch, l.id, l.points FROM batches b JOIN lines l ON l.gw = b.gw AND l.batch = b.prev_batch)
SELECT coalesce(c.gw, p.gw) AS gw, coalesce(c.batch, p.batch) AS batch, coalesce(c.id, p.id) AS id,
       CASE WHEN p.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'removed' ELSE 'corrected' END AS change,
       p.points AS old_points, c.points AS new_points
FROM cur c FULL JOIN prev p ON p.gw = c.gw AND p.batch = c.batch AND p.id = c.id
WHERE p.id IS NULL OR c.id IS NULL OR p.points IS DISTINCT FROM c.points
"""

ALL_STAT_FIELDS_SQL = _q(
    STATS,
    """
SELECT id, gw, stat, value FROM (
  SELECT id, gw, CAST(stats_total_points AS DOUBLE) AS stats_total_points, CAST(stats_minutes AS DOUBLE) AS stats_minutes,
         CAST(stats_goals_scored AS DOUBLE) AS stats_goals_scored, CAST(stats_assists AS DOUBLE) AS stats_assists,
         CAST(stats_clean_sheets AS DOUBLE) AS stats_clean_sheets, CAST(stats_bonus AS DOUBLE) AS stats_bonus,
         stats_rating, CAST(stats_featured AS DOUBLE) AS stats_featured
  FROM stats) UNPIVOT INCLUDE NULLS (value FOR stat IN (COLUMNS('stats_.*')))
""",
)

SQUAD_POINTS = SCORED + """,
slot_points AS (
  SELECT p.league_id, p.team_id, p.gw, p.element, p.played, count(s.element) AS scores,
         CAST(coalesce(sum(s.points), 0) AS BIGINT) AS points
  FROM picks p LEFT JOIN scored s USING (league_id, team_id, gw, element)
  GROUP BY ALL
)"""

# The best eleven of every formation: a goalkeeper, d defenders, f forwards and midfielders for the rest.
BENCH_REGRET_SQL = _q(
    SQUAD_POINTS,
    """,
placed AS (
  SELECT s.*, d.element_type, row_number() OVER (PARTITION BY league_id, team_id, gw, element_type ORDER BY points DESC) AS place
  FROM slot_points s LEFT JOIN draft_info d ON d.id = s.element
),
formations AS (
  SELECT d, f, 10 - d - f AS m FROM range(3, 11) AS a(d), range(1, 9) AS b(f) WHERE d + f <= 10
),
tried AS (
  SELECT league_id, team_id, gw, d, f, sum(points) AS total
  FROM placed, formations
  WHERE (element_type = 1 AND place <= 1) OR (element_type = 2 AND place <= d)
     OR (element_type = 3 AND place <= m) OR (element_type = 4 AND place <= f)
  GROUP BY ALL HAVING count(*) = 11
),
weeks AS (
  SELECT league_id, team_id, gw, CAST(coalesce(sum(points) FILTER (played), 0) AS BIGINT) AS starter_points
  FROM slot_points GROUP BY ALL HAVING sum(scores) > 0
),
best AS (SELECT league_id, team_id, gw, CAST(max(total) AS BIGINT) AS best_points FROM tried GROUP BY ALL)
SELECT league_id, team_id, gw, starter_points, best_points, best_points - starter_points AS points_left
FROM weeks LEFT JOIN best USING (league_id, team_id, gw)
""",
)

# A week opens a spell when the team's previous gameweek lacks the player.
SQUAD_SPELLS_SQL = _q(
    SQUAD_POINTS,
    """,
team_weeks AS (
  SELECT *, lag(gw) OVER (PARTITION BY league_id, team_id ORDER BY gw) AS prev_gw,
         min(gw) OVER (PARTITION BY league_id, team_id) AS first_week, max(gw) OVER (PARTITION BY league_id, team_id) AS last_week
  FROM (SELECT DISTINCT league_id, team_id, gw FROM picks)
),
marked AS (
  SELECT s.*, w.first_week, w.last_week,
         lag(s.gw) OVER (PARTITION BY league_id, team_id, element ORDER BY gw) IS DISTINCT FROM w.prev_gw OR w.prev_gw IS NULL AS opens
  FROM slot_points s JOIN team_weeks w USING (league_id, team_id, gw)
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY league_id, team_id, element ORDER BY gw) AS spell FROM marked),
spells AS (
  SELECT league_id, team_id, element, min(gw) AS first_gw, max(gw) AS last_gw, count(*) AS weeks,
         count(*) FILTER (played) AS started, min(gw) = min(first_week) AS opening, max(gw) = max(last_week) AS "current",
         CAST(sum(points) AS BIGINT) AS points, CAST(coalesce(sum(points) FILTER (played), 0) AS BIGINT) AS starter_points
  FROM numbered GROUP BY league_id, team_id, element, spell
)
SELECT league_id, team_id, element, first_gw, last_gw, d.web_name AS player, weeks, started, opening, "current", points, starter_points
FROM spells LEFT JOIN draft_info d ON d.id = element
""",
)

FREE_AGENTS_SQL = _q(
    SCORED,
    """,
totals AS (
  SELECT x.draft_id AS element, CAST(sum(coalesce(s.stats_total_points, 0)) AS BIGINT) AS points
  FROM stats s JOIN calendar c ON c.id = s.gw JOIN crosswalk x ON x.fantasy_id = s.id GROUP BY x.draft_id
),
held AS (
  SELECT DISTINCT league_id, element FROM picks JOIN (SELECT league_id, max(gw) AS gw FROM picks GROUP BY league_id) USING (league_id, gw)
),
candidates AS (
  SELECT l.league_id, d.id AS element, d.web_name AS player, d.element_type, coalesce(t.points, 0) AS points,
         row_number() OVER (PARTITION BY l.league_id ORDER BY coalesce(t.points, 0) DESC, d.draft_rank ASC NULLS LAST, d.id) AS pos
  FROM (SELECT DISTINCT league_id FROM picks) l CROSS JOIN draft_info d LEFT JOIN totals t ON t.element = d.id
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.league_id = l.league_id AND h.element = d.id)
)
SELECT league_id, CAST(pos AS INTEGER) AS pos, element, player, element_type, points FROM candidates WHERE pos <= 10
""",
)

MATCHES = SCORED + """,
latest_matches AS (
  SELECT DISTINCT match_id, league_id, gw, team_id, opponent_id FROM fixtures f
  WHERE batch = (SELECT max(batch) FROM fixtures g WHERE g.match_id = f.match_id)
    AND team_id <> opponent_id AND gw IN (SELECT id FROM calendar WHERE finished)
),
sides AS (
  SELECT match_id, league_id, gw, team_id, opponent_id FROM latest_matches
  UNION ALL SELECT match_id, league_id, gw, opponent_id, team_id FROM latest_matches
),
week_points AS (SELECT league_id, team_id, gw, CAST(sum(points) AS BIGINT) AS points FROM scored WHERE played GROUP BY ALL),
results AS MATERIALIZED (
  SELECT s.match_id, s.league_id, s.gw, s.team_id, s.opponent_id, coalesce(a.points, 0) AS points, coalesce(b.points, 0) AS opponent_points,
         CASE WHEN coalesce(a.points, 0) > coalesce(b.points, 0) THEN 'win'
              WHEN coalesce(a.points, 0) = coalesce(b.points, 0) THEN 'draw' ELSE 'loss' END AS result
  FROM sides s
  LEFT JOIN week_points a ON a.league_id = s.league_id AND a.team_id = s.team_id AND a.gw = s.gw
  LEFT JOIN week_points b ON b.league_id = s.league_id AND b.team_id = s.opponent_id AND b.gw = s.gw
)"""

HEAD_TO_HEAD_RESULTS_SQL = _q(MATCHES, "SELECT * FROM results")

HEAD_TO_HEAD_TABLE_SQL = _q(
    MATCHES,
    """,
teams AS (
  SELECT league_id, team_id, count(*) AS played, count(*) FILTER (result = 'win') AS wins, count(*) FILTER (result = 'draw') AS draws,
         count(*) FILTER (result = 'loss') AS losses, CAST(sum(points) AS BIGINT) AS points_for, CAST(sum(opponent_points) AS BIGINT) AS points_against
  FROM results GROUP BY league_id, team_id
)
SELECT t.league_id, CAST(row_number() OVER (PARTITION BY t.league_id ORDER BY wins DESC, draws DESC, points_for DESC, t.team_id) AS INTEGER) AS pos,
       t.team_id, coalesce(m.manager, CAST(t.team_id AS VARCHAR)) AS manager, played, wins, draws, losses, points_for, points_against
FROM teams t LEFT JOIN league_teams m ON m.team_id = t.team_id
""",
)

# Every team against every other of its league and gameweek.
SCHEDULE_LUCK_SQL = _q(
    MATCHES,
    """,
weeks AS (SELECT DISTINCT league_id, gw, team_id, points FROM results),
shares AS (
  SELECT a.league_id, a.gw, a.team_id, avg(CASE WHEN b.points < a.points THEN 1.0 WHEN b.points = a.points THEN 0.5 ELSE 0.0 END) AS share
  FROM weeks a JOIN weeks b ON b.league_id = a.league_id AND b.gw = a.gw AND b.team_id <> a.team_id GROUP BY ALL
)
SELECT r.league_id, r.team_id, CAST(sum(CASE result WHEN 'win' THEN 1.0 WHEN 'draw' THEN 0.5 ELSE 0.0 END) AS DOUBLE) AS wins,
       sum(s.share) AS expected_wins
FROM results r JOIN shares s ON s.league_id = r.league_id AND s.gw = r.gw AND s.team_id = r.team_id
GROUP BY r.league_id, r.team_id
""",
)

LINKS = """
draft_names AS (
  SELECT DISTINCT id AS draft_id, element_type, team, lower(regexp_replace(nfc_normalize(first_name), '^\\s+|\\s+$', '', 'g')) AS a,
         lower(regexp_replace(nfc_normalize(second_name), '^\\s+|\\s+$', '', 'g')) AS b,
         lower(regexp_replace(nfc_normalize(web_name), '^\\s+|\\s+$', '', 'g')) AS c FROM draft_players
),
fantasy_names AS (
  SELECT DISTINCT id AS fantasy_id, element_type, team, lower(regexp_replace(nfc_normalize(first_name), '^\\s+|\\s+$', '', 'g')) AS a,
         lower(regexp_replace(nfc_normalize(second_name), '^\\s+|\\s+$', '', 'g')) AS b,
         lower(regexp_replace(nfc_normalize(web_name), '^\\s+|\\s+$', '', 'g')) AS c FROM fantasy_players
),
candidate_pairs AS (
  SELECT DISTINCT d.draft_id, f.fantasy_id FROM draft_names d JOIN fantasy_names f
    ON d.a IS NOT DISTINCT FROM f.a AND d.b IS NOT DISTINCT FROM f.b AND d.c IS NOT DISTINCT FROM f.c
   AND d.element_type IS NOT DISTINCT FROM f.element_type AND d.team IS NOT DISTINCT FROM f.team
),
links AS (
  SELECT i.draft_id, CASE WHEN count(p.fantasy_id) = 0 THEN 'none'
                          WHEN count(p.fantasy_id) = 1 AND max(r.rivals) = 1 THEN 'linked' ELSE 'ambiguous' END AS status,
         count(p.fantasy_id) AS candidates,
         CASE WHEN count(p.fantasy_id) = 1 AND max(r.rivals) = 1 THEN max(p.fantasy_id) END AS fantasy_id
  FROM (SELECT DISTINCT id AS draft_id FROM draft_players) i LEFT JOIN candidate_pairs p USING (draft_id)
  LEFT JOIN (SELECT fantasy_id, count(*) AS rivals FROM candidate_pairs GROUP BY fantasy_id) r ON r.fantasy_id = p.fantasy_id
  GROUP BY i.draft_id
)"""

SEASON_PLAYER_LINKS_SQL = _q(LINKS, "SELECT draft_id, status, candidates, fantasy_id FROM links")

CORRECTED_SEASON_TABLE_SQL = _q(
    SCORED + "," + LINKS,
    """,
reported AS (SELECT league_id, team_id, sum(points) AS points FROM scored WHERE played GROUP BY ALL),
corrected AS (
  SELECT p.league_id, p.team_id, sum(s.stats_total_points) AS points, count(*) FILTER (l.fantasy_id IS NULL) AS unlinked
  FROM picks p JOIN calendar c ON c.id = p.gw LEFT JOIN links l ON l.draft_id = p.element
  LEFT JOIN stats s ON s.id = l.fantasy_id AND s.gw = p.gw WHERE p.played GROUP BY ALL
),
totals AS (
  SELECT t.league_id, t.team_id, CAST(coalesce(r.points, 0) AS BIGINT) AS reported_points,
         CAST(coalesce(c.points, 0) AS BIGINT) AS corrected_points, coalesce(c.unlinked, 0) AS unlinked
  FROM (SELECT DISTINCT league_id, team_id FROM picks) t
  LEFT JOIN reported r USING (league_id, team_id) LEFT JOIN corrected c USING (league_id, team_id)
)
SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY reported_points DESC, team_id)::INTEGER AS reported_pos,
       row_number() OVER (PARTITION BY league_id ORDER BY corrected_points DESC, team_id)::INTEGER AS corrected_pos
FROM totals
""",
)

POINTS_BY_ACTION_SQL = _q(
    SCORED,
    """,
starters AS (SELECT * FROM scored WHERE played),
entries AS (
  SELECT l.id, l.gw, e.identifier AS action, e.points FROM stat_lines l, unnest(l.explain) AS t(f), unnest(f.stats) AS u(e)
  WHERE e.identifier IS NOT NULL AND e.points IS NOT NULL
),
explained AS (
  SELECT s.league_id, s.team_id, e.action, CAST(sum(e.points) AS BIGINT) AS points
  FROM starters s JOIN entries e ON e.id = s.fantasy_id AND e.gw = s.gw GROUP BY ALL
)
SELECT * FROM explained
UNION ALL
SELECT league_id, team_id, NULL, CAST(total - coalesce((SELECT sum(points) FROM explained e WHERE e.league_id = t.league_id AND e.team_id = t.team_id), 0) AS BIGINT)
FROM (SELECT league_id, team_id, sum(points) AS total FROM starters GROUP BY ALL) t
""",
)


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL, for every job that has one."""
    return {
        "load_player_picks": LOAD_PLAYER_PICKS_SQL,
        "load_player_stats": LOAD_PLAYER_STATS_SQL,
        "load_draft_players": LOAD_DRAFT_PLAYERS_SQL,
        "load_fantasy_players": LOAD_FANTASY_PLAYERS_SQL,
        "load_deadlines": LOAD_DEADLINES_SQL,
        "load_managers": LOAD_MANAGERS_SQL,
        "load_row_counts": LOAD_ROW_COUNTS_SQL,
        "player_crosswalk": PLAYER_CROSSWALK_SQL,
        "crosswalk_gaps": CROSSWALK_GAPS_SQL,
        "scored_picks": SCORED_PICKS_SQL,
        "player_gameweeks": PLAYER_GAMEWEEKS_SQL,
        "team_gw_points": TEAM_GW_POINTS_SQL,
        "standings": STANDINGS_SQL,
        "monthly_tables_all_months": MONTHLY_TABLES_ALL_MONTHS_SQL,
        "month_winners": MONTH_WINNERS_SQL,
        "default_monthly_table": DEFAULT_MONTHLY_TABLE_SQL,
        "monthly_table": MONTHLY_TABLE_SQL,
        "latest_standings": LATEST_STANDINGS_SQL,
        "month_list": MONTH_LIST_SQL,
        "team_month_peak": TEAM_MONTH_PEAK_SQL,
        "top_scorers": TOP_SCORERS_SQL,
        "top_scorers_by_month": TOP_SCORERS_BY_MONTH_SQL,
        "form_guide": FORM_GUIDE_SQL,
        "stat_leaders": STAT_LEADERS_SQL,
        "owned_player_totals": OWNED_PLAYER_TOTALS_SQL,
        "player_totals": PLAYER_TOTALS_SQL,
        "player_month_totals": PLAYER_MONTH_TOTALS_SQL,
        "gw_bounds": GW_BOUNDS_SQL,
        "player_month_running": PLAYER_MONTH_RUNNING_SQL,
        "squad_points_breakdown": SQUAD_POINTS_BREAKDOWN_SQL,
        "unscored_picks": UNSCORED_PICKS_SQL,
        "player_ownership": PLAYER_OWNERSHIP_SQL,
        "all_stat_fields": ALL_STAT_FIELDS_SQL,
        "bench_regret": BENCH_REGRET_SQL,
        "squad_spells": SQUAD_SPELLS_SQL,
        "free_agents": FREE_AGENTS_SQL,
        "season_player_links": SEASON_PLAYER_LINKS_SQL,
        "corrected_season_table": CORRECTED_SEASON_TABLE_SQL,
        "points_by_action": POINTS_BY_ACTION_SQL,
    }
