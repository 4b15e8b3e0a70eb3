-- uses: floor_chain
, pairs AS (
  SELECT a.customer_id, a.app_id, a.ad_type, a.package_name, a.platform AS platform_a, b.platform AS platform_b
  FROM jobs a
  JOIN jobs b
    ON a.customer_id = b.customer_id AND a.app_id = b.app_id AND a.ad_type = b.ad_type AND a.package_name = b.package_name
  WHERE a.platform < b.platform
),
shared AS (
  SELECT customer_id, app_id, ad_type, package_name, count(DISTINCT ad_unit_id) AS n
  FROM selected GROUP BY customer_id, app_id, ad_type, package_name
)
SELECT p.customer_id, p.app_id, p.ad_type, p.package_name, p.platform_a, p.platform_b,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_shared
FROM pairs p
LEFT JOIN shared s
  ON s.customer_id = p.customer_id AND s.app_id = p.app_id AND s.ad_type = p.ad_type AND s.package_name = p.package_name
