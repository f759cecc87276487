-- Smoothed power score from week 1 to week 17, ending before a roster's first missing week;
-- a NULL weekly score makes that and every later value NULL.
WITH w AS (
  SELECT _league_id, _year, _matchup_week, roster_id, week_power_points,
         row_number() OVER (PARTITION BY _league_id, _year, roster_id ORDER BY _matchup_week) AS rn
  FROM ({power_ranks}) pr WHERE _matchup_week BETWEEN 1 AND 17),
run AS (SELECT * FROM w WHERE _matchup_week - 1 + 1 = rn)
SELECT _league_id, _year, _matchup_week, roster_id, week_power_points,
       list_reduce(list(week_power_points) OVER (PARTITION BY _league_id, _year, roster_id ORDER BY _matchup_week
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                   lambda a, x: 0.7::DOUBLE * a + 0.3::DOUBLE * x) AS power_rank_score
FROM run
