-- Each scored roster-week with its opponent's roster, reported score and team name.
WITH pr AS ({power_ranks})
SELECT a._league_id, a._year, a._matchup_week, a.roster_id, a.matchup_id, o.roster_id AS opponent_roster_id,
       o.matchup_points AS opponent_starter_points, o.team_name AS opponent_team_name
FROM pr a LEFT JOIN pr o
  ON o._league_id = a._league_id AND o._year = a._year AND o._matchup_week = a._matchup_week
 AND o.matchup_id = a.matchup_id AND o.roster_id <> a.roster_id
