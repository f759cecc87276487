-- The open version of each player.
SELECT * FROM ({players_dim}) WHERE __END_AT IS NULL
