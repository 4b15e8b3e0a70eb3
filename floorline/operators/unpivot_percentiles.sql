-- uses: floor_chain
, vals AS (
  SELECT customer_id, app_id, platform, ad_type, record_pos, country,
         list_filter([p10, p20, p30, p40, p50, p60, p70, p80, p90], lambda x: x IS NOT NULL) AS v
  FROM clean
)
SELECT customer_id, app_id, platform, ad_type, record_pos, country,
       CAST(unnest(range(len(v))) AS INTEGER) AS rung_pos, unnest(v) AS cpm
FROM vals
