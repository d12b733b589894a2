-- Season dimension: latest known dates of each season in each region.
WITH docs AS (
  SELECT source, endpoint, _file, ingest_ts, payload FROM landing_docs
  QUALIFY row_number() OVER (PARTITION BY _file ORDER BY file_modified_ts, ingest_ts, payload) = 1
)
, parsed AS (
  SELECT _file, ingest_ts,
         json_transform(payload, '[{"battlenetId":"INTEGER","region":"VARCHAR","id":"INTEGER","number":"INTEGER","year":"INTEGER","start":"VARCHAR","end":"VARCHAR"}]') AS arr
  FROM docs WHERE source = 'ladder' AND endpoint = 'seasons'
), el AS (
  SELECT _file, ingest_ts, unnest(arr) AS e, unnest(generate_series(1, len(arr))) AS pos FROM parsed
)
SELECT e.battlenetId AS season_bnet_id, e.region AS region, e.id AS ladder_season_id, e.number AS season_number,
       e.year AS season_year, TRY_CAST(e.start AS TIMESTAMPTZ) AS start_ts, TRY_CAST(e.end AS TIMESTAMPTZ) AS end_ts
FROM el
QUALIFY row_number() OVER (PARTITION BY season_bnet_id, region ORDER BY ingest_ts DESC, _file DESC, pos DESC) = 1
