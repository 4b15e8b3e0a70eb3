-- uses: floor_chain
, kinds AS (
  SELECT object_key, country,
         CASE WHEN country IS NULL THEN 'null'
              WHEN NOT regexp_matches(country, '[^\pZ\x{09}-\x{0D}\x{85}\x{1C}-\x{1F}]') THEN 'blank'
              WHEN country <> lower(regexp_replace(country, '^[\pZ\x{09}-\x{0D}\x{85}\x{1C}-\x{1F}]+|[\pZ\x{09}-\x{0D}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) THEN 'variant'
         END AS kind
  FROM records
)
SELECT object_key, country, kind, CAST(count(*) AS BIGINT) AS n_records
FROM kinds WHERE kind IS NOT NULL GROUP BY object_key, country, kind
