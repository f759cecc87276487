-- Every player of every roster-week joined to its roster result (NULL matchup ids match nothing).
SELECT s.*, p.player_id, p.player_name, p.player_position, p.nfl_team, p.player_points, p.is_starter,
       p.years_exp, p.is_rookie, p.injury_status, p.injury_notes, p.college
FROM ({roster_results}) s
JOIN ({player_performances}) p
  ON p._league_id = s._league_id AND p._year = s._year AND p._matchup_week = s._matchup_week
 AND p.roster_id = s.roster_id AND p.matchup_id = s.matchup_id
