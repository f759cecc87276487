-- Owners per league season from its newest rosters and members pulls.
WITH rn AS (SELECT _league_id, _year, max({'w': _matchup_week, 't': _ingested_ts}) AS k FROM rosters GROUP BY ALL),
r AS (SELECT DISTINCT ON (x._league_id, x._year, x.roster_id) x.* FROM rosters x JOIN rn USING (_league_id, _year)
      WHERE x._matchup_week = rn.k.w AND x._ingested_ts = rn.k.t),
un AS (SELECT _league_id, _year, max({'w': _matchup_week, 't': _ingested_ts}) AS k FROM league_users GROUP BY ALL),
u AS (SELECT DISTINCT ON (x._league_id, x._year, x.user_id) x.* FROM league_users x JOIN un USING (_league_id, _year)
      WHERE x._matchup_week = un.k.w AND x._ingested_ts = un.k.t)
SELECT r._league_id, r._year, r.owner_id, u.display_name AS owner_name,
       coalesce(u.metadata.team_name, 'Team ' || u.display_name) AS team_name, r.roster_id
FROM r JOIN u ON u._league_id = r._league_id AND u._year = r._year AND u.user_id = r.owner_id
