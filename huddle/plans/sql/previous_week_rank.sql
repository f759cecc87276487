-- Each ranked roster-week with the same roster's score and rank exactly one week earlier.
WITH pr AS ({power_ranks})
SELECT a._league_id, a._year, a._matchup_week, a.roster_id, a.power_rank_score, a.power_rank,
       b.power_rank_score AS prior_week_power_rank_score, b.power_rank AS prior_week_power_rank
FROM pr a LEFT JOIN pr b
  ON b._league_id = a._league_id AND b._year = a._year AND b.roster_id = a.roster_id
 AND b._matchup_week = a._matchup_week - 1
