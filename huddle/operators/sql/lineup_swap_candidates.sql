-- Every bench player who outscored a starter of the same position in the same roster-week.
WITH d AS ({lineup_detail})
SELECT b._league_id, b._year, b._matchup_week, b.roster_id, b.player_position,
       b.player_id AS bench_player_id, b.player_name AS benched_player_name, b.player_points AS benched_player_points,
       s.player_id AS starter_player_id, s.player_name AS starter_player_name, s.player_points AS starter_player_points,
       (b.player_points::DECIMAL(18,2) - s.player_points::DECIMAL(18,2))::DOUBLE AS point_opportunity_cost
FROM d b JOIN d s
  ON s._league_id = b._league_id AND s._year = b._year AND s._matchup_week = b._matchup_week
 AND s.roster_id = b.roster_id AND s.player_position = b.player_position
WHERE NOT b.is_starter AND s.is_starter AND b.player_points IS NOT NULL AND s.player_points IS NOT NULL
  AND b.player_points::DECIMAL(18,2) > s.player_points::DECIMAL(18,2)
