-- The open version of each league member.
SELECT * FROM ({users_dim}) WHERE __END_AT IS NULL
