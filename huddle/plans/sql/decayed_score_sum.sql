-- Running decayed sum of weekly power scores per roster (NULL scores leave it unchanged).
SELECT _league_id, _year, _matchup_week, roster_id, week_power_points,
       list_reduce(list_prepend(0.0::DOUBLE, list_filter(
         list(week_power_points) OVER (PARTITION BY _league_id, _year, roster_id ORDER BY _matchup_week
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         lambda x: x IS NOT NULL)), lambda a, x: 0.9::DOUBLE * a + x) AS decayed_score
FROM ({power_ranks}) pr
