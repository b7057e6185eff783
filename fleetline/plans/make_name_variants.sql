WITH r AS (SELECT marka, upper(regexp_replace(marka, '^\s+|\s+$', '', 'g')) AS make FROM vehicle_register WHERE marka IS NOT NULL),
s AS (SELECT make, marka, count(*) AS n FROM r WHERE make <> '' GROUP BY 1, 2)
SELECT make, list_sort(list(marka)) AS spellings, sum(n)::BIGINT AS vehicles,
       sum(CASE WHEN marka = make THEN n ELSE 0 END) / sum(n) AS canonical_share
FROM s GROUP BY make HAVING count(*) >= 2
