WITH l AS (SELECT run_date, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j FROM vehicle_lines),
o AS (
  SELECT run_date, NULL AS parent, j AS o FROM l WHERE j IS NOT NULL
  UNION ALL SELECT run_date, 'attributes', json_extract(j, '$.attributes') FROM l WHERE json_type(j, '$.attributes') = 'OBJECT'
  UNION ALL SELECT run_date, 'links', json_extract(j, '$.links') FROM l WHERE json_type(j, '$.links') = 'OBJECT'),
k AS (SELECT run_date, parent, o, unnest(json_keys(o)) AS field FROM o),
t AS (SELECT run_date, parent, field, json_type(o, '$."' || field || '"') AS t FROM k),
seen AS (
  SELECT parent, field,
         CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN t = 'DOUBLE' THEN 'number' ELSE lower(t) END AS json_type,
         count(*) AS lines, min(run_date) AS first_run, max(run_date) AS last_run
  FROM t GROUP BY ALL),
declared(parent, field, column_name) AS (VALUES
    (NULL, 'id', 'id'),
    (NULL, 'type', 'type'),
    ('links', 'self', 'link_self'),
    ('attributes', 'marka', 'marka'),
    ('attributes', 'kategoria-pojazdu', 'kategoria_pojazdu'),
    ('attributes', 'typ', 'typ_attr'),
    ('attributes', 'model', 'model'),
    ('attributes', 'wariant', 'wariant'),
    ('attributes', 'wersja', 'wersja'),
    ('attributes', 'rodzaj-pojazdu', 'rodzaj_pojazdu'),
    ('attributes', 'podrodzaj-pojazdu', 'podrodzaj_pojazdu'),
    ('attributes', 'przeznaczenie-pojazdu', 'przeznaczenie_pojazdu'),
    ('attributes', 'pochodzenie-pojazdu', 'pochodzenie_pojazdu'),
    ('attributes', 'rodzaj-tabliczki-znamionowej', 'rodzaj_tabliczki_znamionowej'),
    ('attributes', 'sposob-produkcji', 'sposob_produkcji'),
    ('attributes', 'rok-produkcji', 'rok_produkcji'),
    ('attributes', 'data-pierwszej-rejestracji-w-kraju', 'data_pierwszej_rejestracji_w_kraju'),
    ('attributes', 'data-ostatniej-rejestracji-w-kraju', 'data_ostatniej_rejestracji_w_kraju'),
    ('attributes', 'data-rejestracji-za-granica', 'data_rejestracji_za_granica'),
    ('attributes', 'pojemnosc-skokowa-silnika', 'pojemnosc_skokowa_silnika'),
    ('attributes', 'stosunek-mocy-silnika-do-masy-wlasnej-motocykle', 'stosunek_mocy_do_masy_motocykle'),
    ('attributes', 'moc-netto-silnika', 'moc_netto_silnika'),
    ('attributes', 'moc-netto-silnika-hybrydowego', 'moc_netto_silnika_hybrydowego'),
    ('attributes', 'masa-wlasna', 'masa_wlasna'),
    ('attributes', 'masa-pojazdu-gotowego-do-jazdy', 'masa_gotowa_do_jazdy'),
    ('attributes', 'dopuszczalna-masa-calkowita', 'dmc'),
    ('attributes', 'max-masa-calkowita', 'max_dmc'),
    ('attributes', 'dopuszczalna-ladownosc', 'dopuszczalna_ladownosc'),
    ('attributes', 'max-ladownosc', 'max_ladownosc'),
    ('attributes', 'dopuszczalna-masa-calkowita-zespolu-pojazdow', 'dmc_zespolu'),
    ('attributes', 'liczba-osi', 'liczba_osi'),
    ('attributes', 'dopuszczalny-nacisk-osi', 'dopuszczalny_nacisk_osi'),
    ('attributes', 'maksymalny-nacisk-osi', 'maksymalny_nacisk_osi'),
    ('attributes', 'max-masa-calkowita-przyczepy-z-hamulcem', 'max_masa_przyczepy_z_hamulcem'),
    ('attributes', 'max-masa-calkowita-przyczepy-bez-hamulca', 'max_masa_przyczepy_bez_hamulca'),
    ('attributes', 'liczba-miejsc-ogolem', 'liczba_miejsc_ogolem'),
    ('attributes', 'liczba-miejsc-siedzacych', 'liczba_miejsc_siedzacych'),
    ('attributes', 'liczba-miejsc-stojacych', 'liczba_miejsc_stojacych'),
    ('attributes', 'rodzaj-paliwa', 'rodzaj_paliwa'),
    ('attributes', 'rodzaj-pierwszego-paliwa-alternatywnego', 'paliwo_alt_1'),
    ('attributes', 'rodzaj-drugiego-paliwa-alternatywnego', 'paliwo_alt_2'),
    ('attributes', 'srednie-zuzycie-paliwa', 'srednie_zuzycie_paliwa'),
    ('attributes', 'poziom-emisji-co2', 'poziom_emisji_co2'),
    ('attributes', 'rodzaj-zawieszenia', 'rodzaj_zawieszenia'),
    ('attributes', 'wyposazenie-i-rodzaj-urzadzenia-radarowego', 'urzadzenie_radarowe'),
    ('attributes', 'hak', 'hak'),
    ('attributes', 'kierownica-po-prawej-stronie', 'kierownica_po_prawej'),
    ('attributes', 'kierownica-po-prawej-stronie-pierwotnie', 'kierownica_po_prawej_pierwotnie'),
    ('attributes', 'katalizator-pochlaniacz', 'katalizator_pochlaniacz'),
    ('attributes', 'nazwa-producenta', 'nazwa_producenta'),
    ('attributes', 'kod-instytutu-transaportu-samochodowego', 'kod_its'),
    ('attributes', 'rozstaw-kol-osi-kierowanej-pozostalych-osi', 'rozstaw_kol_osi_kierowanej_pozostalych'),
    ('attributes', 'max-rozstaw-kol', 'max_rozstaw_kol'),
    ('attributes', 'avg-rozstaw-kol', 'avg_rozstaw_kol'),
    ('attributes', 'min-rozstaw-kol', 'min_rozstaw_kol'),
    ('attributes', 'redukcja-emisji-spalin', 'redukcja_emisji_spalin'),
    ('attributes', 'data-pierwszej-rejestracji', 'data_pierwszej_rejestracji'),
    ('attributes', 'rodzaj-kodowania-rodzaj-podrodzaj-przeznaczenie', 'rodzaj_kodowania'),
    ('attributes', 'kod-rodzaj-podrodzaj-przeznaczenie', 'kod_rodzaj_podrodzaj_przeznaczenie'),
    ('attributes', 'data-wyrejestrowania-pojazdu', 'data_wyrejestrowania_pojazdu'),
    ('attributes', 'przyczyna-wyrejestrowania-pojazdu', 'przyczyna_wyrejestrowania_pojazdu'),
    ('attributes', 'data-wprowadzenia-danych', 'data_wprowadzenia_danych'),
    ('attributes', 'rejestracja-wojewodztwo', 'rejestracja_wojewodztwo'),
    ('attributes', 'rejestracja-gmina', 'rejestracja_gmina'),
    ('attributes', 'rejestracja-powiat', 'rejestracja_powiat'),
    ('attributes', 'wlasciciel-wojewodztwo', 'wlasciciel_wojewodztwo'),
    ('attributes', 'wlasciciel-powiat', 'wlasciciel_powiat'),
    ('attributes', 'wlasciciel-gmina', 'wlasciciel_gmina'),
    ('attributes', 'wlasciciel-wojewodztwo-kod', 'wlasciciel_wojewodztwo_kod'),
    ('attributes', 'wojewodztwo-kod', 'wojewodztwo_kod'),
    ('attributes', 'poziom-emisji-co2-paliwo-alternatywne-1', 'poziom_emisji_co2_paliwo_alt_1'))
SELECT CASE WHEN s.field IS NULL THEN d.parent ELSE s.parent END, coalesce(s.field, d.field), s.json_type, d.column_name, coalesce(s.lines, 0), s.first_run, s.last_run
FROM seen s FULL JOIN declared d ON s.parent IS NOT DISTINCT FROM d.parent AND s.field = d.field
