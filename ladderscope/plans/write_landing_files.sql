-- Where each loaded document lands: source, endpoint, UTC day and, for hourly feeds, hour.
WITH docs AS (
  SELECT source, endpoint, _file, ingest_ts, request_params, payload FROM landing_docs
  QUALIFY row_number() OVER (PARTITION BY _file ORDER BY file_modified_ts, ingest_ts, payload) = 1
)
SELECT _file, source, endpoint, strftime(ingest_ts, '%Y-%m-%d') AS dt,
       CASE WHEN endpoint IN ('activity', 'tier-thresholds') THEN strftime(ingest_ts, '%H') END AS hh
FROM docs
