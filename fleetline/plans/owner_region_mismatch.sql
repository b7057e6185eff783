WITH r AS (SELECT wojewodztwo_kod, wlasciciel_wojewodztwo_kod AS o FROM vehicle_register
           WHERE wojewodztwo_kod IS NOT NULL AND wlasciciel_wojewodztwo_kod IS NOT NULL),
t AS (SELECT wojewodztwo_kod, count(*) AS vehicles, count(*) FILTER (WHERE o <> wojewodztwo_kod) AS other_owner FROM r GROUP BY 1),
p AS (SELECT wojewodztwo_kod, o, count(*) AS n FROM r WHERE o <> wojewodztwo_kod GROUP BY 1, 2),
b AS (SELECT wojewodztwo_kod, arg_min(o, (-n, o)) AS top_owner_code FROM p GROUP BY 1)
SELECT t.wojewodztwo_kod, vehicles, other_owner, other_owner / vehicles AS share, top_owner_code
FROM t LEFT JOIN b USING (wojewodztwo_kod)
