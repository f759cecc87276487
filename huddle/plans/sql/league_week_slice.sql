-- Every power-rank row (no lookup parameter given).
SELECT _league_id, _year, _matchup_week, roster_id, team_name, matchup_points, week_power_points, power_rank
FROM ({power_ranks}) AS pr
