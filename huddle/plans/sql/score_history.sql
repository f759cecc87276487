-- Each roster's weekly power scores as one week-ordered series.
SELECT _league_id, _year, roster_id, list(_matchup_week ORDER BY _matchup_week) AS weeks,
       list(week_power_points ORDER BY _matchup_week) AS scores
FROM ({power_ranks}) AS pr
GROUP BY ALL
