-- Each pick's slot against the player's season output in that league.
WITH dr AS ({draft_results}), pp AS ({player_performances}),
season AS (
  SELECT _league_id, _year, player_id, sum(player_points::DECIMAL(18,2)) AS pts,
         count(CASE WHEN is_starter THEN 1 END) AS ws
  FROM pp GROUP BY ALL),
j AS (
  SELECT dr._league_id, dr._year, dr.draft_id, dr.pick_no, dr.player_id, dr.owner_id,
         coalesce(s.pts, 0) AS pts, coalesce(s.ws, 0) AS ws
  FROM dr LEFT JOIN season s ON s._league_id = dr._league_id AND s._year = dr._year AND s.player_id = dr.player_id),
r AS (SELECT *, rank() OVER (PARTITION BY draft_id ORDER BY pts DESC) AS rk FROM j)
SELECT _league_id, _year, draft_id, pick_no, player_id, owner_id, pts::DOUBLE AS season_points,
       ws::BIGINT AS weeks_started, rk::INTEGER AS points_rank, (pick_no - rk)::INTEGER AS value_over_pick
FROM r
