-- Roster moves per roster and week, each transaction counted once (newest pull, then
-- newest status update).
WITH t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY _ingested_ts DESC, status_updated DESC NULLS LAST) AS rn
    FROM league_transactions) WHERE rn = 1),
inv AS (
  SELECT t.*, unnest(list_distinct(list_concat(coalesce(map_values(adds), []), coalesce(map_values(drops), []),
                                               coalesce(roster_ids, [])))) AS rid
  FROM t)
SELECT _league_id, _year, leg, rid AS roster_id,
  sum(CASE WHEN status = 'complete' THEN len(list_filter(coalesce(map_values(adds), []), lambda v: v = rid)) ELSE 0 END)::BIGINT AS adds,
  sum(CASE WHEN status = 'complete' THEN len(list_filter(coalesce(map_values(drops), []), lambda v: v = rid)) ELSE 0 END)::BIGINT AS drops,
  sum(CASE WHEN status = 'complete' AND type = 'trade' AND coalesce(list_contains(roster_ids, rid), FALSE)
           THEN 1 ELSE 0 END)::BIGINT AS trades,
  sum(CASE WHEN status = 'failed' AND type = 'waiver' AND coalesce(list_contains(roster_ids, rid), FALSE)
           THEN 1 ELSE 0 END)::BIGINT AS failed_waivers,
  sum(CASE WHEN status = 'complete' AND type = 'waiver' AND coalesce(list_contains(roster_ids, rid), FALSE)
           THEN coalesce(settings.waiver_bid, 0) ELSE 0 END)::BIGINT AS faab_spent
FROM inv WHERE rid IS NOT NULL GROUP BY ALL
