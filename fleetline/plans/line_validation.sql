WITH l AS (
  SELECT line_id, line, region_arg, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j FROM vehicle_lines),
a AS (SELECT *, json_extract(j, '$.attributes') AS att, json_extract(j, '$.links') AS lnk FROM l),
v AS (
  SELECT line_id, line,
    j IS NOT NULL AS valid_json,
    j IS NOT NULL AND (CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$.id')::VARCHAR END) IS NOT NULL AS has_id,
    CASE WHEN j IS NULL THEN []::VARCHAR[] ELSE list_sort(list_distinct(list_filter([
      CASE WHEN coalesce(json_type(att, '$."data-pierwszej-rejestracji-w-kraju"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."data-pierwszej-rejestracji-w-kraju"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'data_pierwszej_rejestracji_w_kraju' END, CASE WHEN coalesce(json_type(att, '$."data-ostatniej-rejestracji-w-kraju"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."data-ostatniej-rejestracji-w-kraju"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-ostatniej-rejestracji-w-kraju"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-ostatniej-rejestracji-w-kraju"'), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'data_ostatniej_rejestracji_w_kraju' END, CASE WHEN coalesce(json_type(att, '$."data-rejestracji-za-granica"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."data-rejestracji-za-granica"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-rejestracji-za-granica"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-rejestracji-za-granica"'), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'data_rejestracji_za_granica' END, CASE WHEN coalesce(json_type(att, '$."pojemnosc-skokowa-silnika"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."pojemnosc-skokowa-silnika"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."pojemnosc-skokowa-silnika"') AS DOUBLE) END) IS NULL THEN 'pojemnosc_skokowa_silnika' END, CASE WHEN coalesce(json_type(att, '$."stosunek-mocy-silnika-do-masy-wlasnej-motocykle"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."stosunek-mocy-silnika-do-masy-wlasnej-motocykle"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."stosunek-mocy-silnika-do-masy-wlasnej-motocykle"') AS DOUBLE) END) IS NULL THEN 'stosunek_mocy_do_masy_motocykle' END, CASE WHEN coalesce(json_type(att, '$."moc-netto-silnika"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."moc-netto-silnika"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."moc-netto-silnika"') AS DOUBLE) END) IS NULL THEN 'moc_netto_silnika' END, CASE WHEN coalesce(json_type(att, '$."moc-netto-silnika-hybrydowego"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."moc-netto-silnika-hybrydowego"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."moc-netto-silnika-hybrydowego"') AS DOUBLE) END) IS NULL THEN 'moc_netto_silnika_hybrydowego' END, CASE WHEN coalesce(json_type(att, '$."masa-wlasna"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."masa-wlasna"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."masa-wlasna"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."masa-wlasna"') AS INTEGER) END) IS NULL THEN 'masa_wlasna' END, CASE WHEN coalesce(json_type(att, '$."masa-pojazdu-gotowego-do-jazdy"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."masa-pojazdu-gotowego-do-jazdy"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."masa-pojazdu-gotowego-do-jazdy"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."masa-pojazdu-gotowego-do-jazdy"') AS INTEGER) END) IS NULL THEN 'masa_gotowa_do_jazdy' END, CASE WHEN coalesce(json_type(att, '$."dopuszczalna-masa-calkowita"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."dopuszczalna-masa-calkowita"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."dopuszczalna-masa-calkowita"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."dopuszczalna-masa-calkowita"') AS INTEGER) END) IS NULL THEN 'dmc' END, CASE WHEN coalesce(json_type(att, '$."max-masa-calkowita"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."max-masa-calkowita"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."max-masa-calkowita"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."max-masa-calkowita"') AS INTEGER) END) IS NULL THEN 'max_dmc' END, CASE WHEN coalesce(json_type(att, '$."dopuszczalna-ladownosc"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."dopuszczalna-ladownosc"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."dopuszczalna-ladownosc"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."dopuszczalna-ladownosc"') AS INTEGER) END) IS NULL THEN 'dopuszczalna_ladownosc' END, CASE WHEN coalesce(json_type(att, '$."max-ladownosc"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."max-ladownosc"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."max-ladownosc"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."max-ladownosc"') AS INTEGER) END) IS NULL THEN 'max_ladownosc' END, CASE WHEN coalesce(json_type(att, '$."dopuszczalna-masa-calkowita-zespolu-pojazdow"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."dopuszczalna-masa-calkowita-zespolu-pojazdow"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."dopuszczalna-masa-calkowita-zespolu-pojazdow"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."dopuszczalna-masa-calkowita-zespolu-pojazdow"') AS INTEGER) END) IS NULL THEN 'dmc_zespolu' END, CASE WHEN coalesce(json_type(att, '$."liczba-osi"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."liczba-osi"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."liczba-osi"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."liczba-osi"') AS INTEGER) END) IS NULL THEN 'liczba_osi' END, CASE WHEN coalesce(json_type(att, '$."dopuszczalny-nacisk-osi"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."dopuszczalny-nacisk-osi"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."dopuszczalny-nacisk-osi"') AS DOUBLE) END) IS NULL THEN 'dopuszczalny_nacisk_osi' END, CASE WHEN coalesce(json_type(att, '$."maksymalny-nacisk-osi"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."maksymalny-nacisk-osi"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."maksymalny-nacisk-osi"') AS DOUBLE) END) IS NULL THEN 'maksymalny_nacisk_osi' END, CASE WHEN coalesce(json_type(att, '$."max-masa-calkowita-przyczepy-z-hamulcem"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."max-masa-calkowita-przyczepy-z-hamulcem"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."max-masa-calkowita-przyczepy-z-hamulcem"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."max-masa-calkowita-przyczepy-z-hamulcem"') AS INTEGER) END) IS NULL THEN 'max_masa_przyczepy_z_hamulcem' END, CASE WHEN coalesce(json_type(att, '$."max-masa-calkowita-przyczepy-bez-hamulca"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."max-masa-calkowita-przyczepy-bez-hamulca"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."max-masa-calkowita-przyczepy-bez-hamulca"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."max-masa-calkowita-przyczepy-bez-hamulca"') AS INTEGER) END) IS NULL THEN 'max_masa_przyczepy_bez_hamulca' END, CASE WHEN coalesce(json_type(att, '$."liczba-miejsc-ogolem"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."liczba-miejsc-ogolem"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."liczba-miejsc-ogolem"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."liczba-miejsc-ogolem"') AS INTEGER) END) IS NULL THEN 'liczba_miejsc_ogolem' END, CASE WHEN coalesce(json_type(att, '$."liczba-miejsc-siedzacych"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."liczba-miejsc-siedzacych"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."liczba-miejsc-siedzacych"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."liczba-miejsc-siedzacych"') AS INTEGER) END) IS NULL THEN 'liczba_miejsc_siedzacych' END, CASE WHEN coalesce(json_type(att, '$."liczba-miejsc-stojacych"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."liczba-miejsc-stojacych"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."liczba-miejsc-stojacych"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."liczba-miejsc-stojacych"') AS INTEGER) END) IS NULL THEN 'liczba_miejsc_stojacych' END, CASE WHEN coalesce(json_type(att, '$."srednie-zuzycie-paliwa"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."srednie-zuzycie-paliwa"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."srednie-zuzycie-paliwa"') AS DOUBLE) END) IS NULL THEN 'srednie_zuzycie_paliwa' END, CASE WHEN coalesce(json_type(att, '$."poziom-emisji-co2"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."poziom-emisji-co2"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."poziom-emisji-co2"') AS DOUBLE) END) IS NULL THEN 'poziom_emisji_co2' END, CASE WHEN coalesce(json_type(att, '$."hak"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."hak"') = 'BOOLEAN' THEN json_extract_string(att, '$."hak"') = 'true' END) IS NULL THEN 'hak' END, CASE WHEN coalesce(json_type(att, '$."kierownica-po-prawej-stronie"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."kierownica-po-prawej-stronie"') = 'BOOLEAN' THEN json_extract_string(att, '$."kierownica-po-prawej-stronie"') = 'true' END) IS NULL THEN 'kierownica_po_prawej' END, CASE WHEN coalesce(json_type(att, '$."kierownica-po-prawej-stronie-pierwotnie"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."kierownica-po-prawej-stronie-pierwotnie"') = 'BOOLEAN' THEN json_extract_string(att, '$."kierownica-po-prawej-stronie-pierwotnie"') = 'true' END) IS NULL THEN 'kierownica_po_prawej_pierwotnie' END, CASE WHEN coalesce(json_type(att, '$."katalizator-pochlaniacz"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."katalizator-pochlaniacz"') = 'BOOLEAN' THEN json_extract_string(att, '$."katalizator-pochlaniacz"') = 'true' END) IS NULL THEN 'katalizator_pochlaniacz' END, CASE WHEN coalesce(json_type(att, '$."rozstaw-kol-osi-kierowanej-pozostalych-osi"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."rozstaw-kol-osi-kierowanej-pozostalych-osi"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."rozstaw-kol-osi-kierowanej-pozostalych-osi"') AS DOUBLE) END) IS NULL THEN 'rozstaw_kol_osi_kierowanej_pozostalych' END, CASE WHEN coalesce(json_type(att, '$."max-rozstaw-kol"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."max-rozstaw-kol"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."max-rozstaw-kol"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."max-rozstaw-kol"') AS INTEGER) END) IS NULL THEN 'max_rozstaw_kol' END, CASE WHEN coalesce(json_type(att, '$."avg-rozstaw-kol"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."avg-rozstaw-kol"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."avg-rozstaw-kol"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."avg-rozstaw-kol"') AS INTEGER) END) IS NULL THEN 'avg_rozstaw_kol' END, CASE WHEN coalesce(json_type(att, '$."min-rozstaw-kol"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."min-rozstaw-kol"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."min-rozstaw-kol"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."min-rozstaw-kol"') AS INTEGER) END) IS NULL THEN 'min_rozstaw_kol' END, CASE WHEN coalesce(json_type(att, '$."data-pierwszej-rejestracji"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."data-pierwszej-rejestracji"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-pierwszej-rejestracji"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-pierwszej-rejestracji"'), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'data_pierwszej_rejestracji' END, CASE WHEN coalesce(json_type(att, '$."data-wyrejestrowania-pojazdu"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."data-wyrejestrowania-pojazdu"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-wyrejestrowania-pojazdu"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-wyrejestrowania-pojazdu"'), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'data_wyrejestrowania_pojazdu' END, CASE WHEN coalesce(json_type(att, '$."data-wprowadzenia-danych"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."data-wprowadzenia-danych"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-wprowadzenia-danych"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-wprowadzenia-danych"'), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'data_wprowadzenia_danych' END, CASE WHEN coalesce(json_type(att, '$."poziom-emisji-co2-paliwo-alternatywne-1"'), 'NULL') <> 'NULL' AND (CASE WHEN json_type(att, '$."poziom-emisji-co2-paliwo-alternatywne-1"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."poziom-emisji-co2-paliwo-alternatywne-1"') AS DOUBLE) END) IS NULL THEN 'poziom_emisji_co2_paliwo_alt_1' END
    ], lambda x: x IS NOT NULL))) END AS bad_fields,
    CASE WHEN j IS NULL OR coalesce(json_type(att), '') <> 'OBJECT' THEN []::VARCHAR[]
         ELSE list_sort(list_distinct(list_filter(json_keys(att), lambda x: NOT list_contains(['marka', 'kategoria-pojazdu', 'typ', 'model', 'wariant', 'wersja', 'rodzaj-pojazdu', 'podrodzaj-pojazdu', 'przeznaczenie-pojazdu', 'pochodzenie-pojazdu', 'rodzaj-tabliczki-znamionowej', 'sposob-produkcji', 'rok-produkcji', 'data-pierwszej-rejestracji-w-kraju', 'data-ostatniej-rejestracji-w-kraju', 'data-rejestracji-za-granica', 'pojemnosc-skokowa-silnika', 'stosunek-mocy-silnika-do-masy-wlasnej-motocykle', 'moc-netto-silnika', 'moc-netto-silnika-hybrydowego', 'masa-wlasna', 'masa-pojazdu-gotowego-do-jazdy', 'dopuszczalna-masa-calkowita', 'max-masa-calkowita', 'dopuszczalna-ladownosc', 'max-ladownosc', 'dopuszczalna-masa-calkowita-zespolu-pojazdow', 'liczba-osi', 'dopuszczalny-nacisk-osi', 'maksymalny-nacisk-osi', 'max-masa-calkowita-przyczepy-z-hamulcem', 'max-masa-calkowita-przyczepy-bez-hamulca', 'liczba-miejsc-ogolem', 'liczba-miejsc-siedzacych', 'liczba-miejsc-stojacych', 'rodzaj-paliwa', 'rodzaj-pierwszego-paliwa-alternatywnego', 'rodzaj-drugiego-paliwa-alternatywnego', 'srednie-zuzycie-paliwa', 'poziom-emisji-co2', 'rodzaj-zawieszenia', 'wyposazenie-i-rodzaj-urzadzenia-radarowego', 'hak', 'kierownica-po-prawej-stronie', 'kierownica-po-prawej-stronie-pierwotnie', 'katalizator-pochlaniacz', 'nazwa-producenta', 'kod-instytutu-transaportu-samochodowego', 'rozstaw-kol-osi-kierowanej-pozostalych-osi', 'max-rozstaw-kol', 'avg-rozstaw-kol', 'min-rozstaw-kol', 'redukcja-emisji-spalin', 'data-pierwszej-rejestracji', 'rodzaj-kodowania-rodzaj-podrodzaj-przeznaczenie', 'kod-rodzaj-podrodzaj-przeznaczenie', 'data-wyrejestrowania-pojazdu', 'przyczyna-wyrejestrowania-pojazdu', 'data-wprowadzenia-danych', 'rejestracja-wojewodztwo', 'rejestracja-gmina', 'rejestracja-powiat', 'wlasciciel-wojewodztwo', 'wlasciciel-powiat', 'wlasciciel-gmina', 'wlasciciel-wojewodztwo-kod', 'wojewodztwo-kod', 'poziom-emisji-co2-paliwo-alternatywne-1'], x)))) END AS unknown_fields,
    CASE WHEN j IS NULL THEN false ELSE coalesce((CASE WHEN json_type(att, '$."wojewodztwo-kod"') = 'VARCHAR' THEN json_extract_string(att, '$."wojewodztwo-kod"') WHEN json_type(att, '$."wojewodztwo-kod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wojewodztwo-kod"')::VARCHAR END) <> region_arg, false) END AS region_mismatch
  FROM a)
SELECT line_id, valid_json, has_id, bad_fields, unknown_fields, region_mismatch FROM v
