WITH years AS (SELECT CAST(y AS INTEGER) AS year, make_date(CAST(y AS INTEGER), 12, 31) AS d FROM range(1990, 2026) t(y)),
kinds AS (SELECT DISTINCT rodzaj_pojazdu FROM vehicle_register),
grid AS (SELECT * FROM years, kinds),
c AS (
  SELECT g.year, g.rodzaj_pojazdu,
    (SELECT count(*) FROM vehicle_register v WHERE v.rodzaj_pojazdu IS NOT DISTINCT FROM g.rodzaj_pojazdu
       AND v.data_pierwszej_rejestracji_w_kraju <= g.d AND (v.data_wyrejestrowania_pojazdu IS NULL OR v.data_wyrejestrowania_pojazdu > g.d)) AS active,
    (SELECT count(*) FROM vehicle_register v WHERE v.rodzaj_pojazdu IS NOT DISTINCT FROM g.rodzaj_pojazdu
       AND year(v.data_pierwszej_rejestracji_w_kraju) = g.year) AS registered_in_year,
    (SELECT count(*) FROM vehicle_register v WHERE v.rodzaj_pojazdu IS NOT DISTINCT FROM g.rodzaj_pojazdu
       AND year(v.data_wyrejestrowania_pojazdu) = g.year) AS deregistered_in_year
  FROM grid g)
SELECT year, rodzaj_pojazdu, active, registered_in_year, deregistered_in_year FROM c
WHERE active > 0 OR registered_in_year > 0 OR deregistered_in_year > 0
