-- uses: floor_chain
, unit_counts AS (
  SELECT customer_id, app_id, platform, ad_type, package_name, count(*) AS n FROM slots GROUP BY ALL
),
conf_counts AS (
  SELECT customer_id, app_id, platform, ad_type, package_name, count(DISTINCT slot) AS n FROM entries GROUP BY ALL
),
judged AS (
  SELECT j.*, l.object_key, f.status AS file_status,
         coalesce(u.n, 0) AS n_units, coalesce(c.n, 0) AS n_conf,
         CASE WHEN l.object_key IS NULL THEN 'no_percentiles'
              WHEN f.status IS NULL OR f.status = 'malformed' THEN 'malformed_file'
              WHEN f.status = 'missing_columns' THEN 'missing_columns'
              WHEN coalesce(u.n, 0) = 0 THEN 'no_units'
              WHEN coalesce(c.n, 0) = 0 THEN 'no_configurations'
              ELSE 'ok' END AS status
  FROM jobs j
  LEFT JOIN latest l USING (customer_id, app_id, platform, ad_type)
  LEFT JOIN file_ok f ON f.object_key = l.object_key
  LEFT JOIN unit_counts u USING (customer_id, app_id, platform, ad_type, package_name)
  LEFT JOIN conf_counts c USING (customer_id, app_id, platform, ad_type, package_name)
)
SELECT customer_id, app_id, platform, ad_type, package_name, status, object_key,
       CAST(CASE WHEN status IN ('no_units', 'no_configurations', 'ok') THEN n_units ELSE 0 END AS BIGINT) AS n_units,
       CAST(CASE WHEN status = 'ok' THEN n_conf ELSE 0 END AS BIGINT) AS n_configurations
FROM judged
