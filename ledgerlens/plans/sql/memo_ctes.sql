-- Normalised memos, category votes, unknown memos and their fuzzy matches.
norm AS (
  SELECT DISTINCT household_id, memo,
         trim(upper(regexp_replace(regexp_replace(regexp_replace(regexp_replace(memo,
           '(?i)receipt\s*\d+', ' ', 'g'), '(?i)date\s+\d{1,2}\s+[a-z]{3}\s+\d{4}', ' ', 'g'),
           '(?i)card\s*\d+', ' ', 'g'), '[^\pL]+', ' ', 'g'))) AS normalized
  FROM fact WHERE memo IS NOT NULL
),
fn AS (SELECT f.*, n.normalized FROM fact f LEFT JOIN norm n USING (household_id, memo)),
votes AS (
  SELECT household_id, normalized, category, subcategory, store, CAST(n AS BIGINT) AS support, CAST(t AS BIGINT) AS total,
         n / t AS confidence
  FROM (SELECT *, sum(n) OVER (PARTITION BY household_id, normalized) AS t,
               row_number() OVER (PARTITION BY household_id, normalized
                                  ORDER BY n DESC, category ASC NULLS FIRST, subcategory ASC NULLS FIRST, store ASC NULLS FIRST) AS rk
        FROM (SELECT household_id, normalized, category, subcategory, store, count(*) AS n FROM fn
              WHERE category <> 'Uncategorized' AND normalized IS NOT NULL AND normalized <> '' GROUP BY ALL))
  WHERE rk = 1
),
unknown AS (
  SELECT DISTINCT household_id, normalized FROM fn
  WHERE category = 'Uncategorized' AND normalized IS NOT NULL AND normalized <> ''
),
stop AS (
  SELECT unnest(['THE', 'AND', 'FOR', 'WITH', 'FROM', 'PAY', 'PAYMENT', 'CARD', 'PURCHASE', 'ONLINE', 'TRANSFER', 'DEBIT',
                 'CREDIT', 'POS', 'EFTPOS', 'VISA', 'REF', 'RECEIPT', 'DATE', 'VALUE', 'BANK', 'ACCOUNT', 'AUS', 'PTY',
                 'LTD', 'INC', 'COM', 'WWW', 'NET', 'THANK']) AS w
),
ut AS (
  SELECT household_id, normalized AS unknown, tok FROM (
    SELECT DISTINCT household_id, normalized, unnest(string_split(normalized, ' ')) AS tok FROM unknown)
  WHERE length(tok) >= 3 AND tok NOT IN (SELECT w FROM stop)
),
kt AS (
  SELECT household_id, normalized AS known, tok FROM (
    SELECT DISTINCT household_id, normalized, unnest(string_split(normalized, ' ')) AS tok FROM votes)
  WHERE length(tok) >= 3 AND tok NOT IN (SELECT w FROM stop)
),
un AS (SELECT household_id, unknown, count(*) AS nu FROM ut GROUP BY ALL),
kn AS (SELECT household_id, known, count(*) AS nk FROM kt GROUP BY ALL),
pairs AS (
  SELECT ut.household_id, unknown, known, CAST(count(*) AS BIGINT) AS overlap
  FROM ut JOIN kt ON ut.household_id = kt.household_id AND ut.tok = kt.tok GROUP BY ALL
),
fuzzy AS (
  SELECT household_id, unknown, known, overlap, jaccard, category, subcategory, store FROM (
    SELECT p.*, CAST(overlap AS DOUBLE) / (nu + nk - overlap) AS jaccard, v.category, v.subcategory, v.store,
           row_number() OVER (PARTITION BY p.household_id, p.unknown
                              ORDER BY CAST(overlap AS DOUBLE) / (nu + nk - overlap) DESC, overlap DESC, known ASC) AS rk
    FROM pairs p JOIN un USING (household_id, unknown) JOIN kn USING (household_id, known)
    JOIN votes v ON v.household_id = p.household_id AND v.normalized = p.known)
  WHERE rk = 1
)
