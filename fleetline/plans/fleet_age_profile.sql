WITH a AS (
  SELECT rodzaj_pojazdu,
         CASE WHEN regexp_full_match(rok_produkcji, '[0-9]{4}') AND CAST(rok_produkcji AS INTEGER) BETWEEN 1900 AND 2025
              THEN 2025 - CAST(rok_produkcji AS INTEGER) END AS age
  FROM vehicle_register
  WHERE data_pierwszej_rejestracji_w_kraju <= DATE '2025-12-31'
    AND (data_wyrejestrowania_pojazdu IS NULL OR data_wyrejestrowania_pojazdu > DATE '2025-12-31'))
SELECT rodzaj_pojazdu, count(*) AS vehicles, count(*) FILTER (WHERE age IS NULL) AS unknown_age,
       avg(age) AS mean_age,
       CAST(quantile_disc(age, 0.5) AS INTEGER) AS median_age,
       CAST(quantile_disc(age, 0.9) AS INTEGER) AS p90_age
FROM a GROUP BY 1
