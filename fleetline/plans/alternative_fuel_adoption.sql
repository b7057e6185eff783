WITH y AS (
  SELECT CAST(year(data_pierwszej_rejestracji_w_kraju) AS INTEGER) AS reg_year, count(*) AS vehicles,
         count(*) FILTER (WHERE rodzaj_paliwa = 'ENERGIA ELEKTRYCZNA') AS electric,
         count(*) FILTER (WHERE paliwo_alt_1 = 'ENERGIA ELEKTRYCZNA'
                          AND coalesce(rodzaj_paliwa = 'ENERGIA ELEKTRYCZNA', false) = false) AS hybrid,
         count(*) FILTER (WHERE paliwo_alt_1 = 'GAZ PŁYNNY (PROPAN-BUTAN)') AS lpg
  FROM vehicle_register WHERE data_pierwszej_rejestracji_w_kraju IS NOT NULL GROUP BY 1)
SELECT reg_year, vehicles, electric, hybrid, lpg,
       CAST(sum(electric) OVER (ORDER BY reg_year) AS BIGINT) AS electric_cumulative
FROM y
