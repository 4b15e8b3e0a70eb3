-- uses: floor_chain
SELECT * FROM scaled
