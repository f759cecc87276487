-- Weeks and points of every pickup: a week belongs to the roster's latest pickup of the player.
WITH t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY _ingested_ts DESC, status_updated DESC NULLS LAST) AS rn
    FROM league_transactions) WHERE rn = 1 AND status = 'complete'),
pickups AS (
  SELECT transaction_id, e.key AS player_id, e.value AS roster_id, _league_id, _year, type, leg,
         coalesce(settings.waiver_bid, 0) AS waiver_bid, created
  FROM (SELECT *, unnest(map_entries(adds)) AS e FROM t) WHERE e.value IS NOT NULL),
weeks AS (
  SELECT p._league_id, p._year, p.roster_id, p.player_id, p._matchup_week, p.is_starter, p.player_points,
         max({'leg': k.leg, 'created': k.created, 'id': k.transaction_id}) AS latest
  FROM ({player_performances}) p JOIN pickups k USING (_league_id, _year, roster_id, player_id)
  WHERE k.leg <= p._matchup_week GROUP BY ALL)
SELECT k.transaction_id, k.player_id, k.roster_id, k._league_id, k._year, k.type, k.leg, k.waiver_bid,
       count(w._matchup_week) AS weeks_held, count(CASE WHEN w.is_starter THEN 1 END) AS weeks_started,
       coalesce(sum(CASE WHEN w.is_starter THEN w.player_points::DECIMAL(18,2) END), 0)::DOUBLE AS started_points
FROM pickups k LEFT JOIN weeks w
  ON w._league_id = k._league_id AND w._year = k._year AND w.roster_id = k.roster_id AND w.player_id = k.player_id
 AND w.latest.id = k.transaction_id
GROUP BY ALL
