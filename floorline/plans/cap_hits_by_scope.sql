-- uses: floor_chain
, vals AS (
  SELECT customer_id, app_id, platform, ad_type,
         list_filter([p10, p20, p30, p40, p50, p60, p70, p80, p90], lambda x: x IS NOT NULL) AS v
  FROM scaled
)
SELECT customer_id, app_id, platform, ad_type,
       CAST(sum(len(v)) AS BIGINT) AS n_values,
       CAST(sum(len(list_filter(v, lambda x: x > 500))) AS BIGINT) AS n_capped,
       CAST(sum(len(list_filter(v, lambda x: x = 500))) AS BIGINT) AS n_at_cap,
       max(list_max(v)) AS max_cpm
FROM vals GROUP BY customer_id, app_id, platform, ad_type
