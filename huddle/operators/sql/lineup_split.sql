-- Players of each roster-week labelled starter or bench.
SELECT _league_id, _year, _matchup_week, roster_id, player_id, player_name, player_position, player_points,
       CASE WHEN is_starter THEN 'starter' ELSE 'bench' END AS lineup_role
FROM ({lineup_detail}) d WHERE is_starter IS NOT NULL
