-- uses: floor_chain
, vals AS (
  SELECT object_key, record_pos, country,
         [p10, p20, p30, p40, p50, p60, p70, p80, p90] AS v
  FROM records
),
steps AS (
  SELECT object_key, record_pos, country, i, v[i] AS x,
         max(v[i]) OVER (PARTITION BY object_key, record_pos ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM (SELECT *, unnest(range(1, 10)) AS i FROM vals)
)
SELECT object_key, record_pos, country, 'p' || CAST(min(i) * 10 AS VARCHAR) AS first_drop
FROM steps WHERE x IS NOT NULL AND top IS NOT NULL AND x < top
GROUP BY object_key, record_pos, country
