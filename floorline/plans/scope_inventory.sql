-- uses: floor_chain
, n_cand AS (SELECT customer_id, app_id, platform, ad_type, count(*) AS n FROM candidates GROUP BY ALL),
n_rec AS (SELECT customer_id, app_id, platform, ad_type, count(*) AS n FROM clean GROUP BY ALL),
n_lad AS (SELECT customer_id, app_id, platform, ad_type, count(*) AS n, max(len(prices)) AS m FROM ladders GROUP BY ALL),
n_units AS (SELECT customer_id, app_id, platform, ad_type, package_name, count(*) AS n FROM slots GROUP BY ALL)
SELECT j.customer_id, j.app_id, j.platform, j.ad_type, j.package_name,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_candidates,
       l.object_key AS latest_key,
       CAST(coalesce(r.n, 0) AS BIGINT) AS n_records,
       CAST(coalesce(d.n, 0) AS BIGINT) AS n_countries,
       CAST(coalesce(d.m, 0) AS INTEGER) AS max_ladder,
       CAST(coalesce(u.n, 0) AS BIGINT) AS n_units
FROM jobs j
LEFT JOIN n_cand c USING (customer_id, app_id, platform, ad_type)
LEFT JOIN latest l USING (customer_id, app_id, platform, ad_type)
LEFT JOIN n_rec r USING (customer_id, app_id, platform, ad_type)
LEFT JOIN n_lad d USING (customer_id, app_id, platform, ad_type)
LEFT JOIN n_units u USING (customer_id, app_id, platform, ad_type, package_name)
