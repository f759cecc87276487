-- Matchups of the newest pull of each league-week, one row per roster.
WITH newest AS (SELECT _league_id, _year, _matchup_week, max(_ingested_ts) AS ts FROM matchups GROUP BY ALL)
SELECT DISTINCT ON (m._league_id, m._year, m._matchup_week, m.roster_id) m.*
FROM matchups m JOIN newest n USING (_league_id, _year, _matchup_week)
WHERE m._ingested_ts = n.ts
