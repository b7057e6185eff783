SELECT wojewodztwo_kod, count(*) AS vehicles,
       count(*) FILTER (WHERE contains(pochodzenie_pojazdu, 'IMPORT')) AS imported,
       count(*) FILTER (WHERE contains(pochodzenie_pojazdu, 'IMPORT')) / count(*) AS share,
       avg((data_pierwszej_rejestracji_w_kraju - data_rejestracji_za_granica) / 365.25)
         FILTER (WHERE contains(pochodzenie_pojazdu, 'IMPORT')
                 AND data_pierwszej_rejestracji_w_kraju - data_rejestracji_za_granica >= 0) AS avg_years_abroad
FROM vehicle_register WHERE pochodzenie_pojazdu IS NOT NULL
GROUP BY 1
