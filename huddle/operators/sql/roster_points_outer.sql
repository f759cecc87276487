-- Starter and bench totals for every roster result, with or without players or a game.
WITH s AS ({roster_results}), p AS ({player_performances}),
t AS (
  SELECT s._league_id, s._year, s._matchup_week, s.roster_id, s.matchup_id, s.matchup_points,
         coalesce(sum(CASE WHEN p.is_starter THEN p.player_points::DECIMAL(18,2) END), 0)::DECIMAL(18,2) AS sd,
         coalesce(sum(CASE WHEN NOT p.is_starter THEN p.player_points::DECIMAL(18,2) END), 0)::DECIMAL(18,2) AS bd
  FROM s LEFT JOIN p ON p._league_id = s._league_id AND p._year = s._year
                    AND p._matchup_week = s._matchup_week AND p.roster_id = s.roster_id
  GROUP BY ALL)
SELECT _league_id, _year, _matchup_week, roster_id, matchup_id, matchup_points, sd::DOUBLE AS starter_points,
       bd::DOUBLE AS bench_points, sd::DOUBLE + 0.2::DOUBLE * bd::DOUBLE AS roster_strength
FROM t
