-- uses: parents
SELECT * FROM parents
