-- Rank of each player by points within the roster-week and position, best first.
SELECT _league_id, _year, _matchup_week, roster_id, player_id, player_position, player_points, is_starter,
       rank() OVER (PARTITION BY _league_id, _year, _matchup_week, roster_id, player_position
                    ORDER BY player_points DESC NULLS LAST)::INTEGER AS depth_rank
FROM ({lineup_detail}) d
