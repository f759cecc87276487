-- Every pick with the player's details as landed.
SELECT draft_id, pick_no, round, draft_slot, roster_id, picked_by, player_id,
       metadata.first_name AS first_name, metadata.last_name AS last_name,
       metadata.injury_status AS injury_status, metadata.team AS team, metadata.position AS position,
       _year, _league_id, _matchup_week, _ingested_ts
FROM draft_picks
