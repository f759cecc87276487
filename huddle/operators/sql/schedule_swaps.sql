WITH pulls AS (
    SELECT DISTINCT _league_id, _year, _matchup_week, roster_id, matchup_id, CAST(points AS DECIMAL(18, 2)) AS points
    FROM matchups
    QUALIFY _ingested_ts = max(_ingested_ts) OVER (PARTITION BY _league_id, _year, _matchup_week)
),
starts AS (
    SELECT _league_id, settings.playoff_week_start AS start
    FROM leagues
    QUALIFY row_number() OVER (PARTITION BY _league_id ORDER BY _ingested_ts DESC, _matchup_week DESC) = 1
),
counting AS (
    SELECT p.* FROM pulls p LEFT JOIN starts s USING (_league_id)
    WHERE _matchup_week >= 1 AND (start IS NULL OR _matchup_week < start)
),
games AS (
    SELECT a._league_id, a._year, a._matchup_week, a.roster_id, any_value(b.roster_id) AS opponent
    FROM counting a
    JOIN counting b ON a._league_id = b._league_id AND a._year = b._year AND a._matchup_week = b._matchup_week
        AND a.matchup_id = b.matchup_id AND a.roster_id <> b.roster_id
    GROUP BY ALL
    HAVING count(*) = 1
),
players_of AS (SELECT DISTINCT _league_id, _year, roster_id FROM games),
pairs AS (
    SELECT a._league_id, a._year, a.roster_id, b.roster_id AS schedule_roster_id
    FROM players_of a JOIN players_of b USING (_league_id, _year)
),
meetings AS (
    SELECT p.*, own.points AS own, other.points AS other
    FROM pairs p
    LEFT JOIN games g ON g._league_id = p._league_id AND g._year = p._year AND g.roster_id = p.schedule_roster_id
    LEFT JOIN counting own ON own._league_id = g._league_id AND own._year = g._year
        AND own._matchup_week = g._matchup_week AND own.roster_id = p.roster_id
    LEFT JOIN counting other ON other._league_id = g._league_id AND other._year = g._year
        AND other._matchup_week = g._matchup_week
        AND other.roster_id = CASE WHEN g.opponent = p.roster_id THEN p.schedule_roster_id ELSE g.opponent END
)
SELECT _league_id, _year, roster_id, schedule_roster_id,
    count(*) FILTER (own > other) AS wins, count(*) FILTER (own < other) AS losses, count(*) FILTER (own = other) AS ties
FROM meetings
GROUP BY ALL
