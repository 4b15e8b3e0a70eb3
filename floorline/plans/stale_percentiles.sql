-- uses: floor_chain
, t AS (SELECT max(last_modified) AS as_of FROM artifact_listing)
SELECT s.customer_id, s.app_id, s.platform, s.ad_type, l.last_modified AS latest_modified,
       (epoch_us(t.as_of) - epoch_us(l.last_modified)) / 3.6e9 AS age_hours,
       l.last_modified IS NULL OR (epoch_us(t.as_of) - epoch_us(l.last_modified)) / 3.6e9 > 24.0 * 30 AS stale
FROM scopes s CROSS JOIN t
LEFT JOIN latest l USING (customer_id, app_id, platform, ad_type)
