SELECT wojewodztwo_kod, rodzaj_paliwa, count(*) AS vehicles, avg(poziom_emisji_co2) AS avg_co2,
       min(poziom_emisji_co2) AS min_co2, max(poziom_emisji_co2) AS max_co2
FROM vehicle_register WHERE poziom_emisji_co2 > 0
GROUP BY 1, 2
