-- The three best starters of each scored roster-week with at least one starter.
SELECT _league_id, _year, _matchup_week, roster_id, highest_scoring_players
FROM ({power_ranks}) AS pr
WHERE highest_scoring_players IS NOT NULL
