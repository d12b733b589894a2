-- Professional series sides: latest version per match, both sides, T/P/Z only.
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
SELECT * FROM pm
