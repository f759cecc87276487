-- Bench players ranked first at their position, paired with every starter there.
WITH d AS ({lineup_detail}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY _league_id, _year, _matchup_week, roster_id, player_position
                         ORDER BY player_points DESC NULLS LAST) AS rk
  FROM d WHERE player_position IS NOT NULL)
SELECT b._league_id, b._year, b._matchup_week, b.roster_id, b.player_position,
       b.player_id AS bench_player_id, b.player_points AS benched_player_points,
       s.player_id AS starter_player_id, s.player_points AS starter_player_points,
       (b.player_points::DECIMAL(18,2) - s.player_points::DECIMAL(18,2))::DOUBLE AS point_opportunity_cost
FROM ranked b JOIN d s
  ON s._league_id = b._league_id AND s._year = b._year AND s._matchup_week = b._matchup_week
 AND s.roster_id = b.roster_id AND s.player_position = b.player_position
WHERE NOT b.is_starter AND b.rk = 1 AND s.is_starter
