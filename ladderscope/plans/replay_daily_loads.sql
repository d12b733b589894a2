-- Every path is loaded on the first day on which a version of it appears.
WITH versions AS (
    SELECT DISTINCT source, endpoint, _file, CAST(file_modified_ts AS DATE) AS run_date
    FROM landing_docs
),
known AS (
    SELECT *, min(run_date) OVER (PARTITION BY source, endpoint, _file) AS loaded_on
    FROM versions
),
days AS (
    SELECT run_date, source, endpoint,
           count(*) FILTER (run_date = loaded_on) AS new_files,
           count(*) FILTER (run_date > loaded_on) AS overwritten_files
    FROM known
    GROUP BY ALL
)
SELECT *, CAST(sum(new_files) OVER (PARTITION BY source, endpoint ORDER BY run_date) AS BIGINT) AS total_files
FROM days
