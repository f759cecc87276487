-- Starter and bench totals and roster strength per scored roster-week.
SELECT _league_id, _year, _matchup_week, roster_id, matchup_id, matchup_points, starter_points,
       bench_points, roster_strength
FROM ({power_ranks}) AS pr
