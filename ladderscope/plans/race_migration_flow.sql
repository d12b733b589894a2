-- Characters switching, starting or stopping their main race around each regional balance patch release.
WITH releases AS (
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
  )
  SELECT patch_id, region, version, release_ts FROM (
    SELECT patch_id, 'US' AS region, version, release_us AS release_ts FROM dim_patch WHERE is_versus
    UNION ALL SELECT patch_id, 'EU', version, release_eu FROM dim_patch WHERE is_versus
    UNION ALL SELECT patch_id, 'KR', version, release_kr FROM dim_patch WHERE is_versus)
  WHERE release_ts IS NOT NULL
), snapshots AS (
  WITH typed AS (
    SELECT team_id, CAST(ingest_ts AS DATE) AS snapshot_date, ingest_ts, _file,
           TRY_CAST(request_season AS INTEGER) AS season_bnet_id, legacy_uid, region,
           CASE WHEN league_type BETWEEN 0 AND 6 THEN
             ['BRONZE', 'SILVER', 'GOLD', 'PLATINUM', 'DIAMOND', 'MASTER', 'GRANDMASTER'][league_type + 1] END AS league,
           tier_type AS tier, division_id, rating, wins, losses,
           members[1].character_id AS character_id, members[1].character_name AS character_name,
           members[1].pro_id AS pro_id, members[1].pro_nickname AS pro_nickname,
           CASE regexp_extract(legacy_uid, '\.([1-4])$', 1)
             WHEN '1' THEN 'TERRAN' WHEN '2' THEN 'PROTOSS' WHEN '3' THEN 'ZERG' WHEN '4' THEN 'RANDOM' END AS race,
           last_played, global_rank, region_rank
    FROM team_snapshots
  ), daily AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (
      PARTITION BY team_id, snapshot_date
      ORDER BY ingest_ts DESC, _file DESC, last_played DESC NULLS LAST, wins DESC NULLS LAST,
               losses DESC NULLS LAST, rating DESC NULLS LAST, league DESC NULLS LAST, tier DESC NULLS LAST,
               division_id DESC NULLS LAST, global_rank DESC NULLS LAST, region_rank DESC NULLS LAST,
               season_bnet_id DESC NULLS LAST, legacy_uid DESC NULLS LAST, region DESC NULLS LAST,
               character_id DESC NULLS LAST, character_name DESC NULLS LAST, pro_id DESC NULLS LAST,
               pro_nickname DESC NULLS LAST) = 1
  ), ts AS (
    SELECT * EXCLUDE (_file, prev_games),
           CASE WHEN wins + losses IS NULL THEN NULL
                WHEN prev_games IS NULL OR wins + losses < prev_games THEN wins + losses
                ELSE wins + losses - prev_games END AS games_delta
    FROM (SELECT *, lag(wins + losses) OVER (PARTITION BY team_id ORDER BY snapshot_date) AS prev_games FROM daily)
  )
  SELECT * FROM ts
), phased AS (
  SELECT r.version, r.region, s.character_id, s.race, s.games_delta,
         CASE WHEN s.snapshot_date < CAST(r.release_ts AS DATE) THEN 'pre' ELSE 'post' END AS phase
  FROM releases AS r JOIN snapshots AS s
    ON s.region = r.region
   AND s.snapshot_date >= CAST(r.release_ts AS DATE) - 28
   AND s.snapshot_date < CAST(r.release_ts AS DATE) + 28
  WHERE s.race IS NOT NULL AND s.games_delta > 0
), per_race AS (
  SELECT version, region, character_id, phase, race, sum(games_delta) AS games
  FROM phased GROUP BY version, region, character_id, phase, race
), main AS (
  SELECT * FROM per_race
  QUALIFY row_number() OVER (PARTITION BY version, region, character_id, phase ORDER BY games DESC, race DESC) = 1
), per_character AS (
  SELECT version, region, character_id,
         coalesce(max(race) FILTER (WHERE phase = 'pre'), 'NEW') AS race_from,
         coalesce(max(race) FILTER (WHERE phase = 'post'), 'CHURN') AS race_to
  FROM main GROUP BY version, region, character_id
)
SELECT version, region, race_from, race_to, count(*) AS character_count
FROM per_character GROUP BY version, region, race_from, race_to
