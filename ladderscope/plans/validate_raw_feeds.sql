-- Per feed: loaded documents, JSON-null and empty payloads, last ingest time.
WITH docs AS (
  SELECT source, endpoint, _file, ingest_ts, request_params, payload FROM landing_docs
  QUALIFY row_number() OVER (PARTITION BY _file ORDER BY file_modified_ts, ingest_ts, payload) = 1
)
, checked AS (
  SELECT source, endpoint, ingest_ts,
         CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN json_array_length(payload) END AS items,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN len(json_keys(payload)) END AS fields
  FROM docs
)
SELECT source, endpoint, count(*) AS documents,
       count(*) FILTER (WHERE kind = 'NULL') AS null_payloads,
       count(*) FILTER (WHERE items = 0 OR fields = 0) AS empty_payloads,
       max(ingest_ts) AS last_ingest_ts
FROM checked GROUP BY source, endpoint
