-- uses: bought_skus
SELECT * EXCLUDE (sid, micros), micros / 1e6 AS revenue FROM bought_skus
