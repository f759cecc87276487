-- Reported standings of each counting roster row against those recomputed from games in
-- weeks 1 to the row's week.
WITH mn AS (SELECT _league_id, _year, _matchup_week, max(_ingested_ts) AS ts FROM matchups GROUP BY ALL),
m AS (SELECT DISTINCT ON (x._league_id, x._year, x._matchup_week, x.roster_id) x.*
      FROM matchups x JOIN mn USING (_league_id, _year, _matchup_week) WHERE x._ingested_ts = mn.ts),
rn AS (SELECT _league_id, _year, _matchup_week, max(_ingested_ts) AS ts FROM rosters GROUP BY ALL),
r AS (SELECT DISTINCT ON (x._league_id, x._year, x._matchup_week, x.roster_id) x.*
      FROM rosters x JOIN rn USING (_league_id, _year, _matchup_week) WHERE x._ingested_ts = rn.ts),
sized AS (SELECT *, count(*) OVER (PARTITION BY _league_id, _year, _matchup_week, matchup_id) AS c
          FROM m WHERE matchup_id IS NOT NULL),
g AS (
  SELECT a._league_id, a._year, a._matchup_week AS w, a.roster_id,
         a.points::DECIMAL(18,2) AS own, b.points::DECIMAL(18,2) AS opp
  FROM sized a JOIN sized b
    ON b._league_id = a._league_id AND b._year = a._year AND b._matchup_week = a._matchup_week
   AND b.matchup_id = a.matchup_id AND b.roster_id <> a.roster_id
  WHERE a.c = 2 AND a._matchup_week >= 1),
t AS (
  SELECT r._league_id, r._year, r._matchup_week, r.roster_id,
         r.settings.wins AS reported_wins, count(CASE WHEN g.own > g.opp THEN 1 END) AS computed_wins,
         r.settings.losses AS reported_losses, count(CASE WHEN g.own < g.opp THEN 1 END) AS computed_losses,
         r.settings.ties AS reported_ties, count(CASE WHEN g.own = g.opp THEN 1 END) AS computed_ties,
         r.settings.fpts + r.settings.fpts_decimal / 100.0 AS reported_fpts,
         coalesce(sum(g.own), 0) AS fpts_dec
  FROM r LEFT JOIN g ON g._league_id = r._league_id AND g._year = r._year AND g.roster_id = r.roster_id
                    AND g.w <= r._matchup_week
  WHERE r.settings IS NOT NULL
  GROUP BY ALL)
SELECT _league_id, _year, _matchup_week, roster_id, reported_wins, computed_wins, reported_losses,
       computed_losses, reported_ties, computed_ties, reported_fpts, fpts_dec::DOUBLE AS computed_fpts,
       coalesce(reported_wins = computed_wins AND reported_losses = computed_losses AND reported_ties = computed_ties
                AND abs(reported_fpts::DECIMAL(20,4) - fpts_dec) <= 0.005, FALSE) AS is_consistent
FROM t
