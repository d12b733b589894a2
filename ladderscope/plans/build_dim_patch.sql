-- Game patch dimension: latest known version of each patch with its regional releases.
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
SELECT * FROM dim_patch
