-- Outcome, luck label, efficiency and could-have-won flag per roster-week.
SELECT _league_id, _year, _matchup_week, roster_id, starter_points_percentile, manager_efficiency,
       matchup_outcome, matchup_outcome_type, couldve_won_with_missed_bench_points
FROM ({power_ranks}) AS pr
