WITH c AS (SELECT CAST(year(data_pierwszej_rejestracji_w_kraju) AS INTEGER) AS reg_year, rodzaj_paliwa, count(*) AS vehicles
           FROM vehicle_register WHERE data_pierwszej_rejestracji_w_kraju IS NOT NULL GROUP BY 1, 2)
SELECT a.reg_year, a.rodzaj_paliwa, a.vehicles, a.vehicles / sum(a.vehicles) OVER (PARTITION BY a.reg_year) AS share,
       b.vehicles AS prev_vehicles, a.vehicles - b.vehicles AS change
FROM c a LEFT JOIN c b ON b.reg_year = a.reg_year - 1 AND b.rodzaj_paliwa IS NOT DISTINCT FROM a.rodzaj_paliwa
