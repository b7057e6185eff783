SELECT CAST(year(data_wyrejestrowania_pojazdu) AS INTEGER) AS dereg_year, przyczyna_wyrejestrowania_pojazdu,
       count(*) AS vehicles,
       avg((data_wyrejestrowania_pojazdu - data_pierwszej_rejestracji_w_kraju) / 365.25) AS avg_years_registered
FROM vehicle_register WHERE data_wyrejestrowania_pojazdu IS NOT NULL
GROUP BY 1, 2
