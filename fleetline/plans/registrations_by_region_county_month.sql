SELECT CAST(CASE grouping(wojewodztwo_kod, rejestracja_powiat, month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       wojewodztwo_kod, rejestracja_powiat, month, count(*) AS vehicles
FROM (SELECT wojewodztwo_kod, rejestracja_powiat, CAST(date_trunc('month', data_pierwszej_rejestracji_w_kraju) AS DATE) AS month
      FROM vehicle_register WHERE data_pierwszej_rejestracji_w_kraju IS NOT NULL)
GROUP BY ROLLUP (wojewodztwo_kod, rejestracja_powiat, month)
