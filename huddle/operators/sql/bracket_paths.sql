-- Every match each roster reached, following the links from the matches it won or lost.
WITH RECURSIVE newest AS (SELECT _league_id, _year, bracket, max(_ingested_ts) AS ts FROM playoff_brackets GROUP BY ALL),
b AS (SELECT DISTINCT ON (x._league_id, x._year, x.bracket, x.m) x.*
      FROM playoff_brackets x JOIN newest n USING (_league_id, _year, bracket) WHERE x._ingested_ts = n.ts),
slots AS (
  SELECT _league_id, _year, bracket, r, m, 1 AS slot, t1 AS team, t2 AS opponent, t1_from.w AS from_w, t1_from.l AS from_l, w, l, p FROM b
  UNION ALL
  SELECT _league_id, _year, bracket, r, m, 2, t2, t1, t2_from.w, t2_from.l, w, l, p FROM b),
reached AS (
  SELECT *, team AS roster_id, NULL::INTEGER AS from_m, slot * 2 AS way FROM slots
  WHERE from_w IS NULL AND from_l IS NULL AND team IS NOT NULL
  UNION ALL
  SELECT s.*, a.roster_id, a.m, s.slot * 2 + CASE WHEN s.from_w = a.m AND a.w = a.roster_id THEN 0 ELSE 1 END
  FROM reached a JOIN slots s ON s._league_id = a._league_id AND s._year = a._year AND s.bracket = a.bracket AND s.r > a.r
   AND ((s.from_w = a.m AND a.w = a.roster_id) OR (s.from_l = a.m AND a.l = a.roster_id))),
once AS (SELECT DISTINCT ON (_league_id, _year, bracket, roster_id, m) * FROM reached
         ORDER BY _league_id, _year, bracket, roster_id, m, way)
SELECT _league_id, _year, bracket, roster_id,
       (row_number() OVER (PARTITION BY _league_id, _year, bracket, roster_id ORDER BY r, m))::INTEGER AS step,
       r, m, from_m, opponent AS opponent_roster_id,
       CASE WHEN w = roster_id THEN 'won' WHEN l = roster_id THEN 'lost' END AS result,
       CASE WHEN w = roster_id THEN p WHEN l = roster_id THEN p + 1 END AS place
FROM once
