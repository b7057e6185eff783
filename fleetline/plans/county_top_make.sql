WITH r AS (SELECT wojewodztwo_kod, rejestracja_powiat, upper(regexp_replace(marka, '^\s+|\s+$', '', 'g')) AS make
           FROM vehicle_register WHERE rejestracja_powiat IS NOT NULL AND marka IS NOT NULL),
m AS (SELECT wojewodztwo_kod, rejestracja_powiat, make, count(*) AS n FROM r WHERE make <> '' GROUP BY 1, 2, 3)
SELECT wojewodztwo_kod, rejestracja_powiat, sum(n)::BIGINT AS vehicles, arg_min(make, (-n, make)) AS top_make,
       max(n) AS top_make_vehicles, max(n) / sum(n) AS share
FROM m GROUP BY 1, 2
