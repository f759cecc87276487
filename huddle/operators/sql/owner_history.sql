-- All-time record of every owner over the linked seasons of a league.
WITH RECURSIVE heads AS (
  SELECT _league_id, arg_max(coalesce(previous_league_id, ''), _ingested_ts) AS before, max(_year) AS year
  FROM leagues GROUP BY ALL),
chain AS (
  SELECT _league_id, _league_id AS reached, before, year FROM heads
  UNION ALL
  SELECT c._league_id, h._league_id, h.before, h.year
  FROM chain c JOIN heads h ON h._league_id = c.before AND h.year < c.year),
firsts AS (SELECT _league_id, arg_min(reached, year) AS first_league_id FROM chain GROUP BY ALL),
rn AS (SELECT _league_id, _year, _matchup_week, max(_ingested_ts) AS ts FROM rosters GROUP BY ALL),
owned AS (SELECT DISTINCT r._league_id, r._year, r._matchup_week, r.roster_id, r.owner_id
          FROM rosters r JOIN rn USING (_league_id, _year, _matchup_week) WHERE r._ingested_ts = rn.ts),
mn AS (SELECT _league_id, _year, _matchup_week, max(_ingested_ts) AS ts FROM matchups GROUP BY ALL),
m AS (SELECT DISTINCT x._league_id, x._year, x._matchup_week, x.roster_id, x.matchup_id, x.points
      FROM matchups x JOIN mn USING (_league_id, _year, _matchup_week)
      WHERE x._ingested_ts = mn.ts AND x.matchup_id IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY _league_id, _year, _matchup_week, matchup_id) AS c FROM m),
g AS (SELECT a._league_id, a._year, a._matchup_week, a.roster_id, a.points::DECIMAL(18,2) AS own, b.points::DECIMAL(18,2) AS opp
      FROM sized a JOIN sized b USING (_league_id, _year, _matchup_week, matchup_id)
      WHERE a.c = 2 AND a.roster_id <> b.roster_id),
titles AS (
  SELECT o._league_id, o.owner_id, count(*) AS titles
  FROM ({playoff_placements}) p JOIN owned o USING (_league_id, _year, roster_id)
  WHERE p.place = 1 AND o._matchup_week = (SELECT max(_matchup_week) FROM rosters x
                                           WHERE x._league_id = o._league_id AND x._year = o._year)
  GROUP BY ALL),
records AS (
  SELECT o._league_id, o.owner_id, count(CASE WHEN own > opp THEN 1 END) AS wins, count(CASE WHEN own < opp THEN 1 END) AS losses,
         count(CASE WHEN own = opp THEN 1 END) AS ties, coalesce(sum(own), 0) AS points
  FROM owned o LEFT JOIN g USING (_league_id, _year, _matchup_week, roster_id) WHERE o.owner_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(f.first_league_id, r._league_id) AS first_league_id, r.owner_id, count(*) AS seasons, sum(wins)::BIGINT AS wins,
       sum(losses)::BIGINT AS losses, sum(ties)::BIGINT AS ties, sum(points)::DOUBLE AS points_for,
       coalesce(sum(titles), 0)::BIGINT AS titles
FROM records r LEFT JOIN firsts f USING (_league_id) LEFT JOIN titles t ON t._league_id = r._league_id AND t.owner_id = r.owner_id
GROUP BY ALL
