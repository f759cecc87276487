-- Weekly adds, drops and net adds per player from the newest pull of each list.
WITH newest AS (SELECT _year, _matchup_week, trend, max(_ingested_ts) AS ts FROM player_trends GROUP BY ALL),
t AS (
  SELECT DISTINCT ON (x._year, x._matchup_week, x.trend, x.player_id) x.*
  FROM player_trends x JOIN newest n USING (_year, _matchup_week, trend) WHERE x._ingested_ts = n.ts)
SELECT player_id, _year, _matchup_week,
       coalesce(sum(CASE WHEN trend = 'add' THEN count END), 0)::BIGINT AS adds,
       coalesce(sum(CASE WHEN trend = 'drop' THEN count END), 0)::BIGINT AS drops,
       (coalesce(sum(CASE WHEN trend = 'add' THEN count END), 0)
        - coalesce(sum(CASE WHEN trend = 'drop' THEN count END), 0))::BIGINT AS net_adds
FROM t WHERE trend IN ('add', 'drop') GROUP BY ALL
