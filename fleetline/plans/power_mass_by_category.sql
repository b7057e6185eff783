SELECT kategoria_pojazdu, count(*) AS vehicles, avg(moc_netto_silnika) AS avg_power_kw,
       avg(masa_wlasna) FILTER (WHERE masa_wlasna > 0) AS avg_mass_kg,
       avg(moc_netto_silnika / (masa_wlasna / 1000.0)) FILTER (WHERE masa_wlasna > 0) AS avg_kw_per_tonne
FROM vehicle_register GROUP BY 1
