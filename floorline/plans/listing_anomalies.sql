-- uses: floor_chain
, dated AS (
  SELECT l.object_key, l.last_modified, l.size_bytes, k.kind, k.customer_id, k.app_id, k.file_name,
         CASE WHEN regexp_full_match(coalesce(k.folder, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(k.folder AS DATE) END AS folder_date
  FROM artifact_listing l JOIN key_class k USING (object_key)
),
ties AS (
  SELECT customer_id, app_id, file_name, last_modified
  FROM dated WHERE kind = 'percentile'
  GROUP BY ALL HAVING count(*) > 1
),
judged AS (
  SELECT d.object_key, d.last_modified, d.folder_date,
         CASE WHEN d.size_bytes = 0 THEN 'empty'
              WHEN ends_with(d.object_key, '.tmp') THEN 'partial'
              WHEN d.last_modified >= (CAST(d.folder_date AS TIMESTAMP) AT TIME ZONE 'UTC') + INTERVAL 2 DAY THEN 'reuploaded'
              WHEN d.last_modified < (CAST(d.folder_date AS TIMESTAMP) AT TIME ZONE 'UTC') THEN 'early'
              WHEN d.kind = 'percentile' AND t.file_name IS NOT NULL THEN 'tied' END AS problem
  FROM dated d
  LEFT JOIN ties t ON t.customer_id IS NOT DISTINCT FROM d.customer_id AND t.app_id IS NOT DISTINCT FROM d.app_id
                  AND t.file_name = d.file_name AND t.last_modified = d.last_modified
)
SELECT * FROM judged WHERE problem IS NOT NULL
