-- Each bench player's costliest candidate swaps, ties kept.
WITH c AS ({lineup_swap_candidates})
SELECT * EXCLUDE (best) FROM (
  SELECT *, max(point_opportunity_cost::DECIMAL(18,2)) OVER (
           PARTITION BY _league_id, _year, _matchup_week, roster_id, bench_player_id) AS best
  FROM c)
WHERE point_opportunity_cost::DECIMAL(18,2) = best
