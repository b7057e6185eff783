SELECT wojewodztwo_kod, count(*) AS vehicles,
       avg(data_wprowadzenia_danych - data_ostatniej_rejestracji_w_kraju) AS avg_lag_days,
       CAST(max(data_wprowadzenia_danych - data_ostatniej_rejestracji_w_kraju) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE data_wprowadzenia_danych < data_ostatniej_rejestracji_w_kraju) AS negative_lag
FROM vehicle_register WHERE data_wprowadzenia_danych IS NOT NULL AND data_ostatniej_rejestracji_w_kraju IS NOT NULL
GROUP BY 1
