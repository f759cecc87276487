-- Distinct league-weeks of the matchup feed with their number of pulls.
SELECT _league_id, _year, _matchup_week, count(DISTINCT _ingested_ts) AS pulls
FROM matchups GROUP BY ALL
