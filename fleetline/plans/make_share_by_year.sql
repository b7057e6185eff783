WITH r AS (SELECT CAST(year(data_pierwszej_rejestracji_w_kraju) AS INTEGER) AS reg_year,
                  upper(regexp_replace(marka, '^\s+|\s+$', '', 'g')) AS make
           FROM vehicle_register
           WHERE rodzaj_pojazdu = 'SAMOCHÓD OSOBOWY' AND data_pierwszej_rejestracji_w_kraju IS NOT NULL AND marka IS NOT NULL),
c AS (SELECT reg_year, make, count(*) AS vehicles FROM r WHERE make <> '' GROUP BY 1, 2)
SELECT reg_year, make, vehicles, vehicles / sum(vehicles) OVER (PARTITION BY reg_year) AS share FROM c
