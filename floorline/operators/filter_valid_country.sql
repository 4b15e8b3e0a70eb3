-- uses: floor_chain
SELECT * FROM clean
