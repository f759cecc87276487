-- Form before each week: own score on a roster's first row, else the zero-seeded moving
-- average of strictly earlier non-NULL scores.
SELECT _league_id, _year, _matchup_week, roster_id, week_power_points,
       CASE WHEN row_number() OVER (PARTITION BY _league_id, _year, roster_id ORDER BY _matchup_week) = 1
            THEN week_power_points
            ELSE list_reduce(list_prepend(0.0::DOUBLE, list_filter(
                   list(week_power_points) OVER (PARTITION BY _league_id, _year, roster_id ORDER BY _matchup_week
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                   lambda x: x IS NOT NULL)), lambda a, x: 0.7::DOUBLE * a + 0.3::DOUBLE * x)
       END AS prior_score
FROM ({power_ranks}) pr
