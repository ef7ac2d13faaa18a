-- uses: fetched
SELECT * FROM fetched
