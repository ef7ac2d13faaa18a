-- uses: records
SELECT * FROM records
