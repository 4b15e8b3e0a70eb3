-- uses: floor_chain
SELECT object_key, record_pos, country, p10, p20, p30, p40, p50, p60, p70, p80, p90 FROM records
