-- Catalogue rows as player profiles.
SELECT player_id, _year, _matchup_week, _ingested_ts, coalesce(full_name, last_name) AS player_name,
       position AS player_position, team AS nfl_team, years_exp, injury_status,
       concat_ws(' ', injury_body_part, injury_notes) AS injury_notes, college,
       coalesce(years_exp = 1, FALSE) AS is_rookie
FROM players
