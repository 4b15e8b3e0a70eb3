-- uses: floor_chain
SELECT customer_id, app_id, platform, ad_type,
       'floors/pctl/' || CAST(customer_id AS VARCHAR) || '/' || CAST(app_id AS VARCHAR) || '/' AS input_prefix,
       'floors/pctl/' || CAST(customer_id AS VARCHAR) || '/' || CAST(app_id AS VARCHAR)
         || '/uploads/ad_unit_configurations_' || platform || '_' || ad_type || '.json' AS audit_key
FROM scopes
