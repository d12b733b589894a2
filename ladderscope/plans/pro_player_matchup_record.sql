-- Series record of each player against each race with a 95% Wilson interval.
WITH latest AS (
  SELECT * FROM pro_matches
  QUALIFY row_number() OVER (
    PARTITION BY match_id ORDER BY ingest_ts DESC, _file DESC, sca DESC NULLS LAST) = 1
), sides AS (
  SELECT match_id, pla_id AS player_id, match_date, period AS period_uri, plb_id AS opponent_id,
         upper(rca) AS race, upper(rcb) AS versus_race, sca AS score, scb AS opponent_score, offline
  FROM latest
  UNION ALL
  SELECT match_id, plb_id, match_date, period, pla_id, upper(rcb), upper(rca), scb, sca, offline
  FROM latest
), pm AS (
  SELECT *, TRY_CAST(regexp_extract(period_uri, '(\d+)/?$', 1) AS INTEGER) AS period_id,
         score > opponent_score AS is_win
  FROM sides
  WHERE race IN ('T', 'P', 'Z') AND versus_race IN ('T', 'P', 'Z')
)
, agg AS (
  SELECT player_id, race, versus_race, count(*) AS series,
         count(*) FILTER (WHERE is_win) AS wins,
         count(*) FILTER (WHERE score = opponent_score) AS draws
  FROM pm GROUP BY ALL
)
SELECT player_id, race, versus_race, series, wins, draws,
       wins::DOUBLE / series AS winrate,
       (wins::DOUBLE / series + 1.92 / series
        - 1.96 * sqrt((wins::DOUBLE / series) * (1 - wins::DOUBLE / series) / series + 0.96 / (series::DOUBLE * series)))
        / (1 + 3.84 / series) AS ci_low,
       (wins::DOUBLE / series + 1.92 / series
        + 1.96 * sqrt((wins::DOUBLE / series) * (1 - wins::DOUBLE / series) / series + 0.96 / (series::DOUBLE * series)))
        / (1 + 3.84 / series) AS ci_high
FROM agg
