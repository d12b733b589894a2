-- Raw feed rows as loaded: per landing path its first version, copied unchanged.
WITH docs AS (
  SELECT source, endpoint, _file, ingest_ts, request_params, payload FROM landing_docs
  QUALIFY row_number() OVER (PARTITION BY _file ORDER BY file_modified_ts, ingest_ts, payload) = 1
)
SELECT * FROM docs
