-- Percent rank of each player's points among the same position in the league-week.
SELECT _league_id, _year, _matchup_week, roster_id, player_id, player_position, player_points,
       percent_rank() OVER (PARTITION BY _league_id, _year, _matchup_week, player_position
                            ORDER BY player_points ASC NULLS FIRST) AS position_points_percentile
FROM ({player_performances}) p
