-- Final places from the newest pull of each league season's winners bracket.
WITH newest AS (SELECT _league_id, _year, max(_ingested_ts) AS ts FROM playoff_brackets GROUP BY ALL),
b AS (
  SELECT DISTINCT ON (x._league_id, x._year, x.bracket, x.m) x.*
  FROM playoff_brackets x JOIN newest n USING (_league_id, _year) WHERE x._ingested_ts = n.ts),
placed AS (
  SELECT _league_id, _year, w AS roster_id, p AS place FROM b
  WHERE bracket = 'winners' AND p IS NOT NULL AND w IS NOT NULL AND l IS NOT NULL
  UNION ALL
  SELECT _league_id, _year, l AS roster_id, p + 1 AS place FROM b
  WHERE bracket = 'winners' AND p IS NOT NULL AND w IS NOT NULL AND l IS NOT NULL)
SELECT _league_id, _year, roster_id, min(place)::INTEGER AS place FROM placed GROUP BY ALL
