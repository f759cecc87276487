-- Scores and ranks of every roster over the weeks.
SELECT _league_id, _year, _matchup_week, roster_id, week_power_points, power_rank_score, power_rank,
       power_rank_change
FROM ({power_ranks}) AS pr
ORDER BY _league_id, _year, roster_id, _matchup_week
