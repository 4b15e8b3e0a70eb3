-- uses: floor_chain
SELECT * FROM capped
