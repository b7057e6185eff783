WITH r AS (SELECT upper(regexp_replace(marka, '^\s+|\s+$', '', 'g')) AS make, model
           FROM vehicle_register WHERE model IS NOT NULL AND marka IS NOT NULL),
c AS (SELECT make, model, count(*) AS vehicles FROM r WHERE make <> '' GROUP BY 1, 2),
k AS (SELECT make, model, vehicles, CAST(rank() OVER (PARTITION BY make ORDER BY vehicles DESC) AS INTEGER) AS rank FROM c)
SELECT make, model, vehicles, rank FROM k WHERE rank <= 3
