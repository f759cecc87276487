-- Swaps and missed points of each scored roster-week with at least one swap.
SELECT _league_id, _year, _matchup_week, roster_id, bench_better_than_starters, missed_starter_points
FROM ({power_ranks}) AS pr
WHERE bench_better_than_starters IS NOT NULL
