-- uses: fold_accents, slugs
SELECT label, search, searches FROM fold_accents JOIN slugs USING (label)
