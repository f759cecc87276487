-- Dense power rank per league-week and the change from the roster's previous ranked week.
SELECT _league_id, _year, _matchup_week, roster_id, power_rank_score, power_rank, previous_power_rank,
       power_rank_change
FROM ({power_ranks}) AS pr
