SELECT wojewodztwo_kod, count(*) AS trailers, count(*) FILTER (WHERE data_wyrejestrowania_pojazdu IS NULL) AS registered,
       coalesce(sum(CAST(dopuszczalna_ladownosc AS BIGINT)), 0)::BIGINT AS total_payload_kg, avg(liczba_osi) AS avg_axles
FROM vehicle_register WHERE starts_with(rodzaj_pojazdu, 'PRZYCZEPA') OR starts_with(rodzaj_pojazdu, 'NACZEPA')
GROUP BY 1
