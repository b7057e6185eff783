SELECT CASE WHEN pojemnosc_skokowa_silnika <= 0 THEN 'none' WHEN pojemnosc_skokowa_silnika <= 1000 THEN '1-1000'
            WHEN pojemnosc_skokowa_silnika <= 1400 THEN '1001-1400' WHEN pojemnosc_skokowa_silnika <= 1800 THEN '1401-1800'
            WHEN pojemnosc_skokowa_silnika <= 2500 THEN '1801-2500' ELSE '2501+' END AS band,
       rodzaj_paliwa, count(*) AS vehicles, avg(moc_netto_silnika) AS avg_power_kw
FROM vehicle_register WHERE rodzaj_pojazdu = 'SAMOCHÓD OSOBOWY' AND pojemnosc_skokowa_silnika IS NOT NULL
GROUP BY 1, 2
