-- uses: floor_chain
, digits AS (
  SELECT customer_id, source_pos, id, name,
         regexp_extract(translate(name, '{NON_ASCII_DIGITS}', '{DIGIT_VALUES}'), '_([0-9]+)\n?$', 1) AS d
  FROM ad_units
)
SELECT customer_id, source_pos, id, name,
       CASE WHEN name IS NULL THEN NULL
            WHEN d = '' THEN CAST(0 AS DECIMAL(38, 0))
            ELSE TRY_CAST(d AS DECIMAL(38, 0)) END AS suffix
FROM digits
