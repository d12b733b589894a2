-- Published professional patch shifts of the canonical matchups, 100 series in each phase.
WITH study AS (
  WITH docs AS (
    SELECT source, endpoint, _file, ingest_ts, payload FROM landing_docs
    QUALIFY row_number() OVER (PARTITION BY _file ORDER BY file_modified_ts, ingest_ts, payload) = 1
  )
  , parsed AS (
    SELECT _file, ingest_ts,
           json_transform(payload, '[{"patch":{"id":"BIGINT","build":"BIGINT","version":"VARCHAR","versus":"BOOLEAN"},"releases":{"US":"VARCHAR","EU":"VARCHAR","KR":"VARCHAR"}}]') AS arr
    FROM docs WHERE source = 'ladder' AND endpoint = 'patches'
  ), el AS (
    SELECT _file, ingest_ts, unnest(arr) AS e, unnest(generate_series(1, len(arr))) AS pos FROM parsed
  ), dim_patch AS (
    SELECT e.patch.id AS patch_id, e.patch.build AS build, e.patch.version AS version, e.patch.versus AS is_versus,
           TRY_CAST(e.releases.US AS TIMESTAMPTZ) AS release_us, TRY_CAST(e.releases.EU AS TIMESTAMPTZ) AS release_eu,
           TRY_CAST(e.releases.KR AS TIMESTAMPTZ) AS release_kr
    FROM el
    QUALIFY row_number() OVER (PARTITION BY patch_id ORDER BY ingest_ts DESC, _file DESC, pos DESC) = 1
  ), latest AS (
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
  , rel AS (
    SELECT version, release_eu AS release_ts, CAST(release_eu AS DATE) AS d
    FROM dim_patch WHERE is_versus AND release_eu IS NOT NULL
  ), tagged AS (
    SELECT rel.version, rel.release_ts, pm.race || 'v' || pm.versus_race AS matchup, pm.is_win,
           CASE WHEN pm.match_date < rel.d THEN 'pre' ELSE 'post' END AS phase
    FROM rel JOIN pm ON pm.match_date >= rel.d - 28 AND pm.match_date < rel.d + 28
    WHERE pm.race <> pm.versus_race
  ), counts AS (
    SELECT version, release_ts, matchup,
           count(*) FILTER (WHERE phase = 'pre') AS games_pre,
           count(*) FILTER (WHERE phase = 'pre' AND is_win) AS wins_pre,
           count(*) FILTER (WHERE phase = 'post') AS games_post,
           count(*) FILTER (WHERE phase = 'post' AND is_win) AS wins_post
    FROM tagged GROUP BY version, release_ts, matchup
  )
  SELECT version, release_ts, matchup,
         games_pre, wins_pre::DOUBLE / games_pre AS winrate_pre,
         ((wins_pre::DOUBLE / games_pre) + 1.92 / games_pre - 1.96 * sqrt((wins_pre::DOUBLE / games_pre) * (1 - (wins_pre::DOUBLE / games_pre)) / games_pre + 0.96 / (games_pre::DOUBLE * games_pre))) / (1 + 3.84 / games_pre) AS ci_low_pre,
         ((wins_pre::DOUBLE / games_pre) + 1.92 / games_pre + 1.96 * sqrt((wins_pre::DOUBLE / games_pre) * (1 - (wins_pre::DOUBLE / games_pre)) / games_pre + 0.96 / (games_pre::DOUBLE * games_pre))) / (1 + 3.84 / games_pre) AS ci_high_pre,
         games_post, wins_post::DOUBLE / games_post AS winrate_post,
         ((wins_post::DOUBLE / games_post) + 1.92 / games_post - 1.96 * sqrt((wins_post::DOUBLE / games_post) * (1 - (wins_post::DOUBLE / games_post)) / games_post + 0.96 / (games_post::DOUBLE * games_post))) / (1 + 3.84 / games_post) AS ci_low_post,
         ((wins_post::DOUBLE / games_post) + 1.92 / games_post + 1.96 * sqrt((wins_post::DOUBLE / games_post) * (1 - (wins_post::DOUBLE / games_post)) / games_post + 0.96 / (games_post::DOUBLE * games_post))) / (1 + 3.84 / games_post) AS ci_high_post,
         wins_post::DOUBLE / games_post - wins_pre::DOUBLE / games_pre AS winrate_delta,
         abs(wins_post::DOUBLE / games_post - wins_pre::DOUBLE / games_pre)
           > 1.96 * sqrt(((wins_pre + wins_post)::DOUBLE / (games_pre + games_post))
                         * (1 - (wins_pre + wins_post)::DOUBLE / (games_pre + games_post))
                         * (1.0 / games_pre + 1.0 / games_post)) AS delta_significant
  FROM counts
  WHERE games_pre > 0 AND games_post > 0
)
SELECT version, release_ts, matchup, CAST(round(CAST(CAST(winrate_delta * 100 AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS delta_pct, delta_significant, games_pre, games_post,
       row_number() OVER (ORDER BY release_ts, version, matchup) AS release_order
FROM study
WHERE matchup IN ('PvT', 'TvZ', 'ZvP') AND games_pre >= 100 AND games_post >= 100
