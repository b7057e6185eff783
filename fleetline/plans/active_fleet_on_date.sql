SELECT wojewodztwo_kod,
       count(*) FILTER (WHERE data_pierwszej_rejestracji_w_kraju <= DATE '2025-12-31'
                        AND (data_wyrejestrowania_pojazdu IS NULL OR data_wyrejestrowania_pojazdu > DATE '2025-12-31')) AS active,
       count(*) FILTER (WHERE data_wyrejestrowania_pojazdu <= DATE '2025-12-31') AS deregistered,
       count(*) FILTER (WHERE data_pierwszej_rejestracji_w_kraju > DATE '2025-12-31') AS later
FROM vehicle_register GROUP BY 1
