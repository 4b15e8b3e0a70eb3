-- Common steps of the floor run, as DuckDB CTEs over the input tables.
WITH
jobs AS (
  SELECT DISTINCT customer_id, app_id,
         coalesce(platform, 'android') AS platform,
         coalesce(ad_type, 'reward') AS ad_type,
         package_name
  FROM floor_jobs
),
scopes AS (
  SELECT DISTINCT customer_id, app_id, platform, ad_type FROM jobs
),
key_parts AS (
  SELECT object_key, string_split(object_key, '/') AS parts FROM artifact_listing
  UNION
  SELECT object_key, string_split(object_key, '/') AS parts FROM percentile_files
),
key_kinds AS (
  SELECT object_key,
         CASE WHEN len(parts) >= 3 AND regexp_full_match(parts[3], '[0-9]+') THEN TRY_CAST(parts[3] AS BIGINT) END AS customer_id,
         CASE WHEN len(parts) >= 4 AND regexp_full_match(parts[4], '[0-9]+') THEN TRY_CAST(parts[4] AS BIGINT) END AS app_id,
         CASE WHEN len(parts) >= 5 THEN parts[5] END AS folder,
         CASE WHEN len(parts) >= 6 THEN array_to_string(parts[6:], '/') END AS file_name
  FROM key_parts
),
key_class AS (
  SELECT *,
         CASE WHEN folder = 'uploads' THEN 'audit'
              WHEN ends_with(file_name, '.json') THEN 'percentile'
              ELSE 'other' END AS kind
  FROM key_kinds
),
candidates AS (
  SELECT s.customer_id, s.app_id, s.platform, s.ad_type, l.object_key, l.last_modified
  FROM scopes s
  JOIN artifact_listing l
    ON starts_with(l.object_key, 'floors/pctl/' || CAST(s.customer_id AS VARCHAR) || '/' || CAST(s.app_id AS VARCHAR) || '/')
  WHERE ends_with(l.object_key, s.platform || '_' || s.ad_type || '.json')
    AND NOT contains(l.object_key, '/uploads/')
),
latest AS (
  SELECT customer_id, app_id, platform, ad_type, object_key, last_modified
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY customer_id, app_id, platform, ad_type
             ORDER BY last_modified DESC, object_key) AS rn
    FROM candidates)
  WHERE rn = 1
),
listing_span AS (
  SELECT make_timestamp(CAST(floor((epoch_us(min(last_modified)) + epoch_us(max(last_modified))) / 2) AS BIGINT)) AS mid
  FROM artifact_listing
),
latest_as_of AS (
  SELECT customer_id, app_id, platform, ad_type, object_key, last_modified
  FROM (
    SELECT c.*, row_number() OVER (
             PARTITION BY customer_id, app_id, platform, ad_type
             ORDER BY last_modified DESC, object_key) AS rn
    FROM candidates c, listing_span t
    WHERE c.last_modified <= CAST(t.mid AS TIMESTAMPTZ))
  WHERE rn = 1
),
pfiles AS (
  SELECT f.object_key, f.body
  FROM percentile_files f JOIN key_class k USING (object_key)
  WHERE k.kind = 'percentile'
),
parsed AS (
  SELECT object_key,
         CASE WHEN json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'
              THEN json_extract(body, '$[*]') END AS elems
  FROM pfiles
),
checked AS (
  SELECT object_key, elems,
         elems IS NOT NULL
           AND coalesce(list_bool_and(list_transform(elems, lambda x: coalesce(json_type(x) = 'OBJECT', false))), true) AS shape_ok
  FROM parsed
),
file_status AS (
  SELECT object_key, elems, shape_ok,
         CASE WHEN shape_ok THEN list_filter(
             ['user.country', 'p10', 'p20', 'p30', 'p40', 'p50', 'p60', 'p70', 'p80', 'p90'],
             lambda k: NOT list_contains(list_distinct(flatten(list_transform(elems, lambda x: json_keys(x)))), k)) END AS missing
  FROM checked
),
file_ok AS (
  SELECT object_key,
         CASE WHEN NOT shape_ok THEN 'malformed' WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
         CASE WHEN shape_ok THEN CAST(len(elems) AS BIGINT) END AS n_records,
         missing, elems
  FROM file_status
),
elements AS (
  SELECT object_key, CAST(unnest(range(len(elems))) AS BIGINT) AS record_pos, unnest(elems) AS e
  FROM file_ok WHERE status = 'ok'
),
records AS (
  SELECT object_key, record_pos,
         json_extract_string(e, '$."user.country"') AS country,
         CASE WHEN json_type(e, '$.p10') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.p10') AS DOUBLE) END AS p10,
         CASE WHEN json_type(e, '$.p20') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.p20') AS DOUBLE) END AS p20,
         CASE WHEN json_type(e, '$.p30') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.p30') AS DOUBLE) END AS p30,
         CASE WHEN json_type(e, '$.p40') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.p40') AS DOUBLE) END AS p40,
         CASE WHEN json_type(e, '$.p50') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.p50') AS DOUBLE) END AS p50,
         CASE WHEN json_type(e, '$.p60') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.p60') AS DOUBLE) END AS p60,
         CASE WHEN json_type(e, '$.p70') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.p70') AS DOUBLE) END AS p70,
         CASE WHEN json_type(e, '$.p80') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.p80') AS DOUBLE) END AS p80,
         CASE WHEN json_type(e, '$.p90') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.p90') AS DOUBLE) END AS p90
  FROM elements
),
usable_candidates AS (
  SELECT c.* FROM candidates c JOIN file_ok f USING (object_key) WHERE f.status = 'ok'
),
top_two AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY customer_id, app_id, platform, ad_type
             ORDER BY last_modified DESC, object_key) AS rn,
           count(*) OVER (PARTITION BY customer_id, app_id, platform, ad_type) AS n_usable
    FROM usable_candidates)
  WHERE rn <= 2 AND n_usable >= 2
),
scaled AS (
  SELECT l.customer_id, l.app_id, l.platform, l.ad_type, l.object_key, r.record_pos, r.country,
         r.p10 * 1000.0::DOUBLE AS p10, r.p20 * 1000.0::DOUBLE AS p20, r.p30 * 1000.0::DOUBLE AS p30,
         r.p40 * 1000.0::DOUBLE AS p40, r.p50 * 1000.0::DOUBLE AS p50, r.p60 * 1000.0::DOUBLE AS p60,
         r.p70 * 1000.0::DOUBLE AS p70, r.p80 * 1000.0::DOUBLE AS p80, r.p90 * 1000.0::DOUBLE AS p90
  FROM {CHOSEN} l JOIN records r USING (object_key)
),
capped AS (
  SELECT customer_id, app_id, platform, ad_type, object_key, record_pos, country,
         CASE WHEN p10 > 500 THEN 400.0 ELSE p10 END AS p10, CASE WHEN p20 > 500 THEN 400.0 ELSE p20 END AS p20,
         CASE WHEN p30 > 500 THEN 400.0 ELSE p30 END AS p30, CASE WHEN p40 > 500 THEN 400.0 ELSE p40 END AS p40,
         CASE WHEN p50 > 500 THEN 400.0 ELSE p50 END AS p50, CASE WHEN p60 > 500 THEN 400.0 ELSE p60 END AS p60,
         CASE WHEN p70 > 500 THEN 400.0 ELSE p70 END AS p70, CASE WHEN p80 > 500 THEN 400.0 ELSE p80 END AS p80,
         CASE WHEN p90 > 500 THEN 400.0 ELSE p90 END AS p90
  FROM scaled
),
clean AS (
  SELECT * FROM capped
  WHERE country IS NOT NULL
    AND regexp_matches(country, '[^\pZ\x{09}-\x{0D}\x{85}\x{1C}-\x{1F}]')
),
ladder_groups AS (
  SELECT customer_id, app_id, platform, ad_type, object_key, country,
         min(record_pos) AS first_pos, count(*) AS n_records,
         flatten(list(list_filter([p10, p20, p30, p40, p50, p60, p70, p80, p90], lambda x: x IS NOT NULL)
                      ORDER BY p10 ASC NULLS LAST, p20 ASC NULLS LAST, p30 ASC NULLS LAST, p40 ASC NULLS LAST,
                               p50 ASC NULLS LAST, p60 ASC NULLS LAST, p70 ASC NULLS LAST, p80 ASC NULLS LAST,
                               p90 ASC NULLS LAST, record_pos)) AS prices
  FROM clean
  GROUP BY customer_id, app_id, platform, ad_type, object_key, country
),
ladders AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id, app_id, platform, ad_type, object_key ORDER BY first_pos) - 1 AS INTEGER) AS country_pos
  FROM ladder_groups
),
selected AS (
  SELECT j.customer_id, j.app_id, j.platform, j.ad_type, j.package_name,
         u.source_pos, u.id AS ad_unit_id, u.name AS ad_unit_name
  FROM jobs j
  JOIN ad_units u
    ON u.customer_id = j.customer_id AND u.package_name = j.package_name AND lower(u.ad_format) = lower(j.ad_type)
  WHERE u.name IS NOT NULL AND contains(lower(u.name), 'managed') AND NOT ends_with(u.name, '_1')
),
suffixed AS (
  SELECT *, regexp_extract(translate(ad_unit_name, '{NON_ASCII_DIGITS}', '{DIGIT_VALUES}'), '_([0-9]+)\n?$', 1) AS digits
  FROM selected
),
slots AS (
  SELECT customer_id, app_id, platform, ad_type, package_name, source_pos, ad_unit_id, ad_unit_name,
         CASE WHEN digits = '' THEN CAST(0 AS DECIMAL(38, 0)) ELSE TRY_CAST(digits AS DECIMAL(38, 0)) END AS suffix,
         CAST(row_number() OVER (PARTITION BY customer_id, app_id, platform, ad_type, package_name
                                 ORDER BY length(ltrim(digits, '0')), ltrim(digits, '0'), source_pos) - 1 AS INTEGER) AS slot
  FROM suffixed
),
rungs AS (
  SELECT customer_id, app_id, platform, ad_type, object_key, country, country_pos,
         CAST(unnest(range(len(prices))) AS INTEGER) AS slot, unnest(prices) AS cpm
  FROM ladders
),
assigned AS (
  SELECT s.customer_id, s.app_id, s.platform, s.ad_type, s.package_name, r.object_key, s.slot, s.ad_unit_id, s.ad_unit_name,
         r.country, r.country_pos, r.cpm, printf('%.2f', r.cpm) AS cpm_text
  FROM slots s
  JOIN rungs r
    ON r.customer_id = s.customer_id AND r.app_id = s.app_id AND r.platform = s.platform
   AND r.ad_type = s.ad_type AND r.slot = s.slot
),
price_groups AS (
  SELECT customer_id, app_id, platform, ad_type, package_name, object_key, slot, ad_unit_id, ad_unit_name, cpm_text,
         min(country_pos) AS first_country_pos, min(country) AS smallest,
         list(country ORDER BY country_pos) AS countries
  FROM assigned
  GROUP BY customer_id, app_id, platform, ad_type, package_name, object_key, slot, ad_unit_id, ad_unit_name, cpm_text
),
entries AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY customer_id, app_id, platform, ad_type, package_name, object_key, slot
                                 ORDER BY first_country_pos) - 1 AS INTEGER) AS entry_pos,
         upper(smallest) AS country_group_name,
         list_transform(list_sort(countries), lambda c: lower(c)) AS entry_values
  FROM price_groups
),
