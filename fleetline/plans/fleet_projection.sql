WITH v AS (
  SELECT rodzaj_pojazdu, data_pierwszej_rejestracji_w_kraju AS s, coalesce(data_wyrejestrowania_pojazdu <= DATE '2026-08-31', false) AS gone,
         CASE WHEN data_wyrejestrowania_pojazdu <= DATE '2026-08-31' THEN data_wyrejestrowania_pojazdu ELSE DATE '2026-08-31' END AS e
  FROM vehicle_register WHERE data_pierwszej_rejestracji_w_kraju <= DATE '2026-08-31'),
a AS (SELECT rodzaj_pojazdu, gone, floor((e - s) / 365.25)::INT AS age FROM v WHERE e >= s),
k AS (SELECT rodzaj_pojazdu, unnest(range(0, max(age) + 1))::INT AS age FROM a GROUP BY 1),
r AS (SELECT k.rodzaj_pojazdu, k.age, count(*) AS at_risk, count(*) FILTER (a.gone AND a.age = k.age) AS deregistered
      FROM k JOIN a ON a.rodzaj_pojazdu IS NOT DISTINCT FROM k.rodzaj_pojazdu AND a.age >= k.age GROUP BY 1, 2),
c AS (SELECT rodzaj_pojazdu, age, product(1 - deregistered / at_risk) OVER (PARTITION BY rodzaj_pojazdu ORDER BY age) AS survival,
             max(age) OVER (PARTITION BY rodzaj_pojazdu) AS oldest FROM r),
n AS (SELECT rodzaj_pojazdu, age, count(*) AS n FROM a WHERE NOT gone GROUP BY 1, 2)
SELECT n.rodzaj_pojazdu, y::INT AS years_ahead, sum(n.n * later.survival / now.survival) AS expected
FROM n, range(0, 11) t(y)
JOIN c now ON now.rodzaj_pojazdu IS NOT DISTINCT FROM n.rodzaj_pojazdu AND now.age = n.age
JOIN c later ON later.rodzaj_pojazdu IS NOT DISTINCT FROM n.rodzaj_pojazdu AND later.age = least(n.age + y, now.oldest)
GROUP BY 1, 2
