-- Smoothed power score per roster and the previous smoothed value.
SELECT _league_id, _year, _matchup_week, roster_id, week_power_points, power_rank_score,
       previous_power_rank_score
FROM ({power_ranks}) AS pr
