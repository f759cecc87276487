-- Per player and season week, the catalogue version that started last.
SELECT DISTINCT ON (player_id, _year, _matchup_week) *
FROM ({players_dim}) ORDER BY player_id, _year, _matchup_week, __START_AT DESC
