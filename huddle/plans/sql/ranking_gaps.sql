WITH m AS (
    SELECT DISTINCT _league_id, _year, _matchup_week, roster_id, matchup_id, players
    FROM matchups
    QUALIFY _ingested_ts = max(_ingested_ts) OVER (PARTITION BY _league_id, _year, _matchup_week)
),
r AS (
    SELECT DISTINCT _league_id, _year, _matchup_week, roster_id, owner_id
    FROM rosters
    QUALIFY _ingested_ts = max(_ingested_ts) OVER (PARTITION BY _league_id, _year, _matchup_week)
),
u AS (
    SELECT DISTINCT _league_id, _year, _matchup_week, user_id
    FROM league_users
    QUALIFY _ingested_ts = max(_ingested_ts) OVER (PARTITION BY _league_id, _year, _matchup_week)
),
c AS (
    SELECT DISTINCT _year, _matchup_week, player_id
    FROM players
    QUALIFY _ingested_ts = max(_ingested_ts) OVER (PARTITION BY _year, _matchup_week)
),
known AS (
    SELECT DISTINCT _league_id, _year, _matchup_week, roster_id
    FROM (SELECT _league_id, _year, _matchup_week, roster_id, unnest(players) AS player_id FROM m)
    JOIN c USING (_year, _matchup_week, player_id)
),
spans AS (SELECT _league_id, _year, min(_matchup_week) AS a, max(_matchup_week) AS b FROM m GROUP BY ALL),
expected AS (
    SELECT DISTINCT m._league_id, m._year, CAST(w.week AS INTEGER) AS _matchup_week, m.roster_id
    FROM m JOIN spans s USING (_league_id, _year)
    JOIN (SELECT unnest(range(0, 100)) AS week) w ON w.week BETWEEN s.a AND s.b
),
checked AS (
    SELECT e.*, m.roster_id IS NOT NULL AS pulled, m.matchup_id, r.roster_id IS NOT NULL AS has_roster, r.owner_id,
        EXISTS (SELECT 1 FROM u WHERE u._league_id = e._league_id AND u._year = e._year
                AND u._matchup_week = e._matchup_week AND u.user_id = r.owner_id) AS is_member,
        EXISTS (SELECT 1 FROM c WHERE c._year = e._year AND c._matchup_week = e._matchup_week) AS has_catalogue,
        k.roster_id IS NOT NULL AS has_player
    FROM expected e
    LEFT JOIN m USING (_league_id, _year, _matchup_week, roster_id)
    LEFT JOIN r USING (_league_id, _year, _matchup_week, roster_id)
    LEFT JOIN known k USING (_league_id, _year, _matchup_week, roster_id)
)
SELECT _league_id, _year, _matchup_week, roster_id, 'not_pulled' AS reason FROM checked WHERE NOT pulled
UNION ALL SELECT _league_id, _year, _matchup_week, roster_id, 'no_game' FROM checked WHERE pulled AND matchup_id IS NULL
UNION ALL SELECT _league_id, _year, _matchup_week, roster_id, 'no_roster' FROM checked WHERE pulled AND NOT has_roster
UNION ALL SELECT _league_id, _year, _matchup_week, roster_id, 'no_owner' FROM checked WHERE pulled AND has_roster AND owner_id IS NULL
UNION ALL SELECT _league_id, _year, _matchup_week, roster_id, 'unknown_owner' FROM checked WHERE pulled AND owner_id IS NOT NULL AND NOT is_member
UNION ALL SELECT _league_id, _year, _matchup_week, roster_id, 'no_catalogue' FROM checked WHERE pulled AND NOT has_catalogue
UNION ALL SELECT _league_id, _year, _matchup_week, roster_id, 'no_known_player' FROM checked WHERE pulled AND has_catalogue AND NOT has_player
