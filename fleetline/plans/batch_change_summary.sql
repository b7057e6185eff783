WITH l AS (
  SELECT run_date, window_to, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j
  FROM vehicle_lines WHERE pipeline = 'current'),
a AS (SELECT *, json_extract(j, '$.attributes') AS att, json_extract(j, '$.links') AS lnk FROM l),
flat AS (
  SELECT run_date, window_to, line,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$.id')::VARCHAR END AS id,
    CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') WHEN json_type(j, '$.type') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(j, '$.type')::VARCHAR END AS type,
    CASE WHEN json_type(lnk, '$."self"') = 'VARCHAR' THEN json_extract_string(lnk, '$."self"') WHEN json_type(lnk, '$."self"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(lnk, '$."self"')::VARCHAR END AS link_self,
    CASE WHEN json_type(att, '$."marka"') = 'VARCHAR' THEN json_extract_string(att, '$."marka"') WHEN json_type(att, '$."marka"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."marka"')::VARCHAR END AS marka,
    CASE WHEN json_type(att, '$."kategoria-pojazdu"') = 'VARCHAR' THEN json_extract_string(att, '$."kategoria-pojazdu"') WHEN json_type(att, '$."kategoria-pojazdu"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."kategoria-pojazdu"')::VARCHAR END AS kategoria_pojazdu,
    CASE WHEN json_type(att, '$."typ"') = 'VARCHAR' THEN json_extract_string(att, '$."typ"') WHEN json_type(att, '$."typ"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."typ"')::VARCHAR END AS typ_attr,
    CASE WHEN json_type(att, '$."model"') = 'VARCHAR' THEN json_extract_string(att, '$."model"') WHEN json_type(att, '$."model"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."model"')::VARCHAR END AS model,
    CASE WHEN json_type(att, '$."wariant"') = 'VARCHAR' THEN json_extract_string(att, '$."wariant"') WHEN json_type(att, '$."wariant"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wariant"')::VARCHAR END AS wariant,
    CASE WHEN json_type(att, '$."wersja"') = 'VARCHAR' THEN json_extract_string(att, '$."wersja"') WHEN json_type(att, '$."wersja"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wersja"')::VARCHAR END AS wersja,
    CASE WHEN json_type(att, '$."rodzaj-pojazdu"') = 'VARCHAR' THEN json_extract_string(att, '$."rodzaj-pojazdu"') WHEN json_type(att, '$."rodzaj-pojazdu"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rodzaj-pojazdu"')::VARCHAR END AS rodzaj_pojazdu,
    CASE WHEN json_type(att, '$."podrodzaj-pojazdu"') = 'VARCHAR' THEN json_extract_string(att, '$."podrodzaj-pojazdu"') WHEN json_type(att, '$."podrodzaj-pojazdu"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."podrodzaj-pojazdu"')::VARCHAR END AS podrodzaj_pojazdu,
    CASE WHEN json_type(att, '$."przeznaczenie-pojazdu"') = 'VARCHAR' THEN json_extract_string(att, '$."przeznaczenie-pojazdu"') WHEN json_type(att, '$."przeznaczenie-pojazdu"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."przeznaczenie-pojazdu"')::VARCHAR END AS przeznaczenie_pojazdu,
    CASE WHEN json_type(att, '$."pochodzenie-pojazdu"') = 'VARCHAR' THEN json_extract_string(att, '$."pochodzenie-pojazdu"') WHEN json_type(att, '$."pochodzenie-pojazdu"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."pochodzenie-pojazdu"')::VARCHAR END AS pochodzenie_pojazdu,
    CASE WHEN json_type(att, '$."rodzaj-tabliczki-znamionowej"') = 'VARCHAR' THEN json_extract_string(att, '$."rodzaj-tabliczki-znamionowej"') WHEN json_type(att, '$."rodzaj-tabliczki-znamionowej"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rodzaj-tabliczki-znamionowej"')::VARCHAR END AS rodzaj_tabliczki_znamionowej,
    CASE WHEN json_type(att, '$."sposob-produkcji"') = 'VARCHAR' THEN json_extract_string(att, '$."sposob-produkcji"') WHEN json_type(att, '$."sposob-produkcji"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."sposob-produkcji"')::VARCHAR END AS sposob_produkcji,
    CASE WHEN json_type(att, '$."rok-produkcji"') = 'VARCHAR' THEN json_extract_string(att, '$."rok-produkcji"') WHEN json_type(att, '$."rok-produkcji"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rok-produkcji"')::VARCHAR END AS rok_produkcji,
    CASE WHEN json_type(att, '$."data-pierwszej-rejestracji-w-kraju"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-pierwszej-rejestracji-w-kraju"'), '%Y-%m-%d') AS DATE) END AS data_pierwszej_rejestracji_w_kraju,
    CASE WHEN json_type(att, '$."data-ostatniej-rejestracji-w-kraju"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-ostatniej-rejestracji-w-kraju"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-ostatniej-rejestracji-w-kraju"'), '%Y-%m-%d') AS DATE) END AS data_ostatniej_rejestracji_w_kraju,
    CASE WHEN json_type(att, '$."data-rejestracji-za-granica"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-rejestracji-za-granica"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-rejestracji-za-granica"'), '%Y-%m-%d') AS DATE) END AS data_rejestracji_za_granica,
    CASE WHEN json_type(att, '$."pojemnosc-skokowa-silnika"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."pojemnosc-skokowa-silnika"') AS DOUBLE) END AS pojemnosc_skokowa_silnika,
    CASE WHEN json_type(att, '$."stosunek-mocy-silnika-do-masy-wlasnej-motocykle"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."stosunek-mocy-silnika-do-masy-wlasnej-motocykle"') AS DOUBLE) END AS stosunek_mocy_do_masy_motocykle,
    CASE WHEN json_type(att, '$."moc-netto-silnika"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."moc-netto-silnika"') AS DOUBLE) END AS moc_netto_silnika,
    CASE WHEN json_type(att, '$."moc-netto-silnika-hybrydowego"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."moc-netto-silnika-hybrydowego"') AS DOUBLE) END AS moc_netto_silnika_hybrydowego,
    CASE WHEN json_type(att, '$."masa-wlasna"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."masa-wlasna"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."masa-wlasna"') AS INTEGER) END AS masa_wlasna,
    CASE WHEN json_type(att, '$."masa-pojazdu-gotowego-do-jazdy"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."masa-pojazdu-gotowego-do-jazdy"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."masa-pojazdu-gotowego-do-jazdy"') AS INTEGER) END AS masa_gotowa_do_jazdy,
    CASE WHEN json_type(att, '$."dopuszczalna-masa-calkowita"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."dopuszczalna-masa-calkowita"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."dopuszczalna-masa-calkowita"') AS INTEGER) END AS dmc,
    CASE WHEN json_type(att, '$."max-masa-calkowita"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."max-masa-calkowita"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."max-masa-calkowita"') AS INTEGER) END AS max_dmc,
    CASE WHEN json_type(att, '$."dopuszczalna-ladownosc"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."dopuszczalna-ladownosc"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."dopuszczalna-ladownosc"') AS INTEGER) END AS dopuszczalna_ladownosc,
    CASE WHEN json_type(att, '$."max-ladownosc"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."max-ladownosc"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."max-ladownosc"') AS INTEGER) END AS max_ladownosc,
    CASE WHEN json_type(att, '$."dopuszczalna-masa-calkowita-zespolu-pojazdow"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."dopuszczalna-masa-calkowita-zespolu-pojazdow"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."dopuszczalna-masa-calkowita-zespolu-pojazdow"') AS INTEGER) END AS dmc_zespolu,
    CASE WHEN json_type(att, '$."liczba-osi"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."liczba-osi"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."liczba-osi"') AS INTEGER) END AS liczba_osi,
    CASE WHEN json_type(att, '$."dopuszczalny-nacisk-osi"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."dopuszczalny-nacisk-osi"') AS DOUBLE) END AS dopuszczalny_nacisk_osi,
    CASE WHEN json_type(att, '$."maksymalny-nacisk-osi"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."maksymalny-nacisk-osi"') AS DOUBLE) END AS maksymalny_nacisk_osi,
    CASE WHEN json_type(att, '$."max-masa-calkowita-przyczepy-z-hamulcem"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."max-masa-calkowita-przyczepy-z-hamulcem"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."max-masa-calkowita-przyczepy-z-hamulcem"') AS INTEGER) END AS max_masa_przyczepy_z_hamulcem,
    CASE WHEN json_type(att, '$."max-masa-calkowita-przyczepy-bez-hamulca"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."max-masa-calkowita-przyczepy-bez-hamulca"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."max-masa-calkowita-przyczepy-bez-hamulca"') AS INTEGER) END AS max_masa_przyczepy_bez_hamulca,
    CASE WHEN json_type(att, '$."liczba-miejsc-ogolem"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."liczba-miejsc-ogolem"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."liczba-miejsc-ogolem"') AS INTEGER) END AS liczba_miejsc_ogolem,
    CASE WHEN json_type(att, '$."liczba-miejsc-siedzacych"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."liczba-miejsc-siedzacych"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."liczba-miejsc-siedzacych"') AS INTEGER) END AS liczba_miejsc_siedzacych,
    CASE WHEN json_type(att, '$."liczba-miejsc-stojacych"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."liczba-miejsc-stojacych"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."liczba-miejsc-stojacych"') AS INTEGER) END AS liczba_miejsc_stojacych,
    CASE WHEN json_type(att, '$."rodzaj-paliwa"') = 'VARCHAR' THEN json_extract_string(att, '$."rodzaj-paliwa"') WHEN json_type(att, '$."rodzaj-paliwa"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rodzaj-paliwa"')::VARCHAR END AS rodzaj_paliwa,
    CASE WHEN json_type(att, '$."rodzaj-pierwszego-paliwa-alternatywnego"') = 'VARCHAR' THEN json_extract_string(att, '$."rodzaj-pierwszego-paliwa-alternatywnego"') WHEN json_type(att, '$."rodzaj-pierwszego-paliwa-alternatywnego"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rodzaj-pierwszego-paliwa-alternatywnego"')::VARCHAR END AS paliwo_alt_1,
    CASE WHEN json_type(att, '$."rodzaj-drugiego-paliwa-alternatywnego"') = 'VARCHAR' THEN json_extract_string(att, '$."rodzaj-drugiego-paliwa-alternatywnego"') WHEN json_type(att, '$."rodzaj-drugiego-paliwa-alternatywnego"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rodzaj-drugiego-paliwa-alternatywnego"')::VARCHAR END AS paliwo_alt_2,
    CASE WHEN json_type(att, '$."srednie-zuzycie-paliwa"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."srednie-zuzycie-paliwa"') AS DOUBLE) END AS srednie_zuzycie_paliwa,
    CASE WHEN json_type(att, '$."poziom-emisji-co2"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."poziom-emisji-co2"') AS DOUBLE) END AS poziom_emisji_co2,
    CASE WHEN json_type(att, '$."rodzaj-zawieszenia"') = 'VARCHAR' THEN json_extract_string(att, '$."rodzaj-zawieszenia"') WHEN json_type(att, '$."rodzaj-zawieszenia"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rodzaj-zawieszenia"')::VARCHAR END AS rodzaj_zawieszenia,
    CASE WHEN json_type(att, '$."wyposazenie-i-rodzaj-urzadzenia-radarowego"') = 'VARCHAR' THEN json_extract_string(att, '$."wyposazenie-i-rodzaj-urzadzenia-radarowego"') WHEN json_type(att, '$."wyposazenie-i-rodzaj-urzadzenia-radarowego"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wyposazenie-i-rodzaj-urzadzenia-radarowego"')::VARCHAR END AS urzadzenie_radarowe,
    CASE WHEN json_type(att, '$."hak"') = 'BOOLEAN' THEN json_extract_string(att, '$."hak"') = 'true' END AS hak,
    CASE WHEN json_type(att, '$."kierownica-po-prawej-stronie"') = 'BOOLEAN' THEN json_extract_string(att, '$."kierownica-po-prawej-stronie"') = 'true' END AS kierownica_po_prawej,
    CASE WHEN json_type(att, '$."kierownica-po-prawej-stronie-pierwotnie"') = 'BOOLEAN' THEN json_extract_string(att, '$."kierownica-po-prawej-stronie-pierwotnie"') = 'true' END AS kierownica_po_prawej_pierwotnie,
    CASE WHEN json_type(att, '$."katalizator-pochlaniacz"') = 'BOOLEAN' THEN json_extract_string(att, '$."katalizator-pochlaniacz"') = 'true' END AS katalizator_pochlaniacz,
    CASE WHEN json_type(att, '$."nazwa-producenta"') = 'VARCHAR' THEN json_extract_string(att, '$."nazwa-producenta"') WHEN json_type(att, '$."nazwa-producenta"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."nazwa-producenta"')::VARCHAR END AS nazwa_producenta,
    CASE WHEN json_type(att, '$."kod-instytutu-transaportu-samochodowego"') = 'VARCHAR' THEN json_extract_string(att, '$."kod-instytutu-transaportu-samochodowego"') WHEN json_type(att, '$."kod-instytutu-transaportu-samochodowego"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."kod-instytutu-transaportu-samochodowego"')::VARCHAR END AS kod_its,
    CASE WHEN json_type(att, '$."rozstaw-kol-osi-kierowanej-pozostalych-osi"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."rozstaw-kol-osi-kierowanej-pozostalych-osi"') AS DOUBLE) END AS rozstaw_kol_osi_kierowanej_pozostalych,
    CASE WHEN json_type(att, '$."max-rozstaw-kol"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."max-rozstaw-kol"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."max-rozstaw-kol"') AS INTEGER) END AS max_rozstaw_kol,
    CASE WHEN json_type(att, '$."avg-rozstaw-kol"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."avg-rozstaw-kol"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."avg-rozstaw-kol"') AS INTEGER) END AS avg_rozstaw_kol,
    CASE WHEN json_type(att, '$."min-rozstaw-kol"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(att, '$."min-rozstaw-kol"') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(att, '$."min-rozstaw-kol"') AS INTEGER) END AS min_rozstaw_kol,
    CASE WHEN json_type(att, '$."redukcja-emisji-spalin"') = 'VARCHAR' THEN json_extract_string(att, '$."redukcja-emisji-spalin"') WHEN json_type(att, '$."redukcja-emisji-spalin"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."redukcja-emisji-spalin"')::VARCHAR END AS redukcja_emisji_spalin,
    CASE WHEN json_type(att, '$."data-pierwszej-rejestracji"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-pierwszej-rejestracji"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-pierwszej-rejestracji"'), '%Y-%m-%d') AS DATE) END AS data_pierwszej_rejestracji,
    CASE WHEN json_type(att, '$."rodzaj-kodowania-rodzaj-podrodzaj-przeznaczenie"') = 'VARCHAR' THEN json_extract_string(att, '$."rodzaj-kodowania-rodzaj-podrodzaj-przeznaczenie"') WHEN json_type(att, '$."rodzaj-kodowania-rodzaj-podrodzaj-przeznaczenie"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rodzaj-kodowania-rodzaj-podrodzaj-przeznaczenie"')::VARCHAR END AS rodzaj_kodowania,
    CASE WHEN json_type(att, '$."kod-rodzaj-podrodzaj-przeznaczenie"') = 'VARCHAR' THEN json_extract_string(att, '$."kod-rodzaj-podrodzaj-przeznaczenie"') WHEN json_type(att, '$."kod-rodzaj-podrodzaj-przeznaczenie"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."kod-rodzaj-podrodzaj-przeznaczenie"')::VARCHAR END AS kod_rodzaj_podrodzaj_przeznaczenie,
    CASE WHEN json_type(att, '$."data-wyrejestrowania-pojazdu"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-wyrejestrowania-pojazdu"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-wyrejestrowania-pojazdu"'), '%Y-%m-%d') AS DATE) END AS data_wyrejestrowania_pojazdu,
    CASE WHEN json_type(att, '$."przyczyna-wyrejestrowania-pojazdu"') = 'VARCHAR' THEN json_extract_string(att, '$."przyczyna-wyrejestrowania-pojazdu"') WHEN json_type(att, '$."przyczyna-wyrejestrowania-pojazdu"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."przyczyna-wyrejestrowania-pojazdu"')::VARCHAR END AS przyczyna_wyrejestrowania_pojazdu,
    CASE WHEN json_type(att, '$."data-wprowadzenia-danych"') = 'VARCHAR' AND regexp_full_match(json_extract_string(att, '$."data-wprowadzenia-danych"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(json_extract_string(att, '$."data-wprowadzenia-danych"'), '%Y-%m-%d') AS DATE) END AS data_wprowadzenia_danych,
    CASE WHEN json_type(att, '$."rejestracja-wojewodztwo"') = 'VARCHAR' THEN json_extract_string(att, '$."rejestracja-wojewodztwo"') WHEN json_type(att, '$."rejestracja-wojewodztwo"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rejestracja-wojewodztwo"')::VARCHAR END AS rejestracja_wojewodztwo,
    CASE WHEN json_type(att, '$."rejestracja-gmina"') = 'VARCHAR' THEN json_extract_string(att, '$."rejestracja-gmina"') WHEN json_type(att, '$."rejestracja-gmina"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rejestracja-gmina"')::VARCHAR END AS rejestracja_gmina,
    CASE WHEN json_type(att, '$."rejestracja-powiat"') = 'VARCHAR' THEN json_extract_string(att, '$."rejestracja-powiat"') WHEN json_type(att, '$."rejestracja-powiat"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."rejestracja-powiat"')::VARCHAR END AS rejestracja_powiat,
    CASE WHEN json_type(att, '$."wlasciciel-wojewodztwo"') = 'VARCHAR' THEN json_extract_string(att, '$."wlasciciel-wojewodztwo"') WHEN json_type(att, '$."wlasciciel-wojewodztwo"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wlasciciel-wojewodztwo"')::VARCHAR END AS wlasciciel_wojewodztwo,
    CASE WHEN json_type(att, '$."wlasciciel-powiat"') = 'VARCHAR' THEN json_extract_string(att, '$."wlasciciel-powiat"') WHEN json_type(att, '$."wlasciciel-powiat"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wlasciciel-powiat"')::VARCHAR END AS wlasciciel_powiat,
    CASE WHEN json_type(att, '$."wlasciciel-gmina"') = 'VARCHAR' THEN json_extract_string(att, '$."wlasciciel-gmina"') WHEN json_type(att, '$."wlasciciel-gmina"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wlasciciel-gmina"')::VARCHAR END AS wlasciciel_gmina,
    CASE WHEN json_type(att, '$."wlasciciel-wojewodztwo-kod"') = 'VARCHAR' THEN json_extract_string(att, '$."wlasciciel-wojewodztwo-kod"') WHEN json_type(att, '$."wlasciciel-wojewodztwo-kod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wlasciciel-wojewodztwo-kod"')::VARCHAR END AS wlasciciel_wojewodztwo_kod,
    CASE WHEN json_type(att, '$."wojewodztwo-kod"') = 'VARCHAR' THEN json_extract_string(att, '$."wojewodztwo-kod"') WHEN json_type(att, '$."wojewodztwo-kod"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(att, '$."wojewodztwo-kod"')::VARCHAR END AS wojewodztwo_kod,
    CASE WHEN json_type(att, '$."poziom-emisji-co2-paliwo-alternatywne-1"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(att, '$."poziom-emisji-co2-paliwo-alternatywne-1"') AS DOUBLE) END AS poziom_emisji_co2_paliwo_alt_1
  FROM a),
per_run AS (SELECT * FROM flat WHERE id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id, run_date ORDER BY window_to DESC, line DESC) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date) AS k FROM per_run),
cls AS (
  SELECT n.run_date,
         CASE WHEN p.id IS NULL AND r.id IS NULL THEN 'inserted'
              WHEN p.id IS NOT NULL AND n.id IS NOT DISTINCT FROM p.id AND n.type IS NOT DISTINCT FROM p.type AND n.link_self IS NOT DISTINCT FROM p.link_self AND n.marka IS NOT DISTINCT FROM p.marka AND n.kategoria_pojazdu IS NOT DISTINCT FROM p.kategoria_pojazdu AND n.typ_attr IS NOT DISTINCT FROM p.typ_attr AND n.model IS NOT DISTINCT FROM p.model AND n.wariant IS NOT DISTINCT FROM p.wariant AND n.wersja IS NOT DISTINCT FROM p.wersja AND n.rodzaj_pojazdu IS NOT DISTINCT FROM p.rodzaj_pojazdu AND n.podrodzaj_pojazdu IS NOT DISTINCT FROM p.podrodzaj_pojazdu AND n.przeznaczenie_pojazdu IS NOT DISTINCT FROM p.przeznaczenie_pojazdu AND n.pochodzenie_pojazdu IS NOT DISTINCT FROM p.pochodzenie_pojazdu AND n.rodzaj_tabliczki_znamionowej IS NOT DISTINCT FROM p.rodzaj_tabliczki_znamionowej AND n.sposob_produkcji IS NOT DISTINCT FROM p.sposob_produkcji AND n.rok_produkcji IS NOT DISTINCT FROM p.rok_produkcji AND n.data_pierwszej_rejestracji_w_kraju IS NOT DISTINCT FROM p.data_pierwszej_rejestracji_w_kraju AND n.data_ostatniej_rejestracji_w_kraju IS NOT DISTINCT FROM p.data_ostatniej_rejestracji_w_kraju AND n.data_rejestracji_za_granica IS NOT DISTINCT FROM p.data_rejestracji_za_granica AND n.pojemnosc_skokowa_silnika IS NOT DISTINCT FROM p.pojemnosc_skokowa_silnika AND n.stosunek_mocy_do_masy_motocykle IS NOT DISTINCT FROM p.stosunek_mocy_do_masy_motocykle AND n.moc_netto_silnika IS NOT DISTINCT FROM p.moc_netto_silnika AND n.moc_netto_silnika_hybrydowego IS NOT DISTINCT FROM p.moc_netto_silnika_hybrydowego AND n.masa_wlasna IS NOT DISTINCT FROM p.masa_wlasna AND n.masa_gotowa_do_jazdy IS NOT DISTINCT FROM p.masa_gotowa_do_jazdy AND n.dmc IS NOT DISTINCT FROM p.dmc AND n.max_dmc IS NOT DISTINCT FROM p.max_dmc AND n.dopuszczalna_ladownosc IS NOT DISTINCT FROM p.dopuszczalna_ladownosc AND n.max_ladownosc IS NOT DISTINCT FROM p.max_ladownosc AND n.dmc_zespolu IS NOT DISTINCT FROM p.dmc_zespolu AND n.liczba_osi IS NOT DISTINCT FROM p.liczba_osi AND n.dopuszczalny_nacisk_osi IS NOT DISTINCT FROM p.dopuszczalny_nacisk_osi AND n.maksymalny_nacisk_osi IS NOT DISTINCT FROM p.maksymalny_nacisk_osi AND n.max_masa_przyczepy_z_hamulcem IS NOT DISTINCT FROM p.max_masa_przyczepy_z_hamulcem AND n.max_masa_przyczepy_bez_hamulca IS NOT DISTINCT FROM p.max_masa_przyczepy_bez_hamulca AND n.liczba_miejsc_ogolem IS NOT DISTINCT FROM p.liczba_miejsc_ogolem AND n.liczba_miejsc_siedzacych IS NOT DISTINCT FROM p.liczba_miejsc_siedzacych AND n.liczba_miejsc_stojacych IS NOT DISTINCT FROM p.liczba_miejsc_stojacych AND n.rodzaj_paliwa IS NOT DISTINCT FROM p.rodzaj_paliwa AND n.paliwo_alt_1 IS NOT DISTINCT FROM p.paliwo_alt_1 AND n.paliwo_alt_2 IS NOT DISTINCT FROM p.paliwo_alt_2 AND n.srednie_zuzycie_paliwa IS NOT DISTINCT FROM p.srednie_zuzycie_paliwa AND n.poziom_emisji_co2 IS NOT DISTINCT FROM p.poziom_emisji_co2 AND n.rodzaj_zawieszenia IS NOT DISTINCT FROM p.rodzaj_zawieszenia AND n.urzadzenie_radarowe IS NOT DISTINCT FROM p.urzadzenie_radarowe AND n.hak IS NOT DISTINCT FROM p.hak AND n.kierownica_po_prawej IS NOT DISTINCT FROM p.kierownica_po_prawej AND n.kierownica_po_prawej_pierwotnie IS NOT DISTINCT FROM p.kierownica_po_prawej_pierwotnie AND n.katalizator_pochlaniacz IS NOT DISTINCT FROM p.katalizator_pochlaniacz AND n.nazwa_producenta IS NOT DISTINCT FROM p.nazwa_producenta AND n.kod_its IS NOT DISTINCT FROM p.kod_its AND n.rozstaw_kol_osi_kierowanej_pozostalych IS NOT DISTINCT FROM p.rozstaw_kol_osi_kierowanej_pozostalych AND n.max_rozstaw_kol IS NOT DISTINCT FROM p.max_rozstaw_kol AND n.avg_rozstaw_kol IS NOT DISTINCT FROM p.avg_rozstaw_kol AND n.min_rozstaw_kol IS NOT DISTINCT FROM p.min_rozstaw_kol AND n.redukcja_emisji_spalin IS NOT DISTINCT FROM p.redukcja_emisji_spalin AND n.data_pierwszej_rejestracji IS NOT DISTINCT FROM p.data_pierwszej_rejestracji AND n.rodzaj_kodowania IS NOT DISTINCT FROM p.rodzaj_kodowania AND n.kod_rodzaj_podrodzaj_przeznaczenie IS NOT DISTINCT FROM p.kod_rodzaj_podrodzaj_przeznaczenie AND n.data_wyrejestrowania_pojazdu IS NOT DISTINCT FROM p.data_wyrejestrowania_pojazdu AND n.przyczyna_wyrejestrowania_pojazdu IS NOT DISTINCT FROM p.przyczyna_wyrejestrowania_pojazdu AND n.data_wprowadzenia_danych IS NOT DISTINCT FROM p.data_wprowadzenia_danych AND n.rejestracja_wojewodztwo IS NOT DISTINCT FROM p.rejestracja_wojewodztwo AND n.rejestracja_gmina IS NOT DISTINCT FROM p.rejestracja_gmina AND n.rejestracja_powiat IS NOT DISTINCT FROM p.rejestracja_powiat AND n.wlasciciel_wojewodztwo IS NOT DISTINCT FROM p.wlasciciel_wojewodztwo AND n.wlasciciel_powiat IS NOT DISTINCT FROM p.wlasciciel_powiat AND n.wlasciciel_gmina IS NOT DISTINCT FROM p.wlasciciel_gmina AND n.wlasciciel_wojewodztwo_kod IS NOT DISTINCT FROM p.wlasciciel_wojewodztwo_kod AND n.wojewodztwo_kod IS NOT DISTINCT FROM p.wojewodztwo_kod AND n.poziom_emisji_co2_paliwo_alt_1 IS NOT DISTINCT FROM p.poziom_emisji_co2_paliwo_alt_1 THEN 'unchanged'
              WHEN p.id IS NULL AND n.id IS NOT DISTINCT FROM r.id AND n.type IS NOT DISTINCT FROM r.type AND n.link_self IS NOT DISTINCT FROM r.link_self AND n.marka IS NOT DISTINCT FROM r.marka AND n.kategoria_pojazdu IS NOT DISTINCT FROM r.kategoria_pojazdu AND n.typ_attr IS NOT DISTINCT FROM r.typ_attr AND n.model IS NOT DISTINCT FROM r.model AND n.wariant IS NOT DISTINCT FROM r.wariant AND n.wersja IS NOT DISTINCT FROM r.wersja AND n.rodzaj_pojazdu IS NOT DISTINCT FROM r.rodzaj_pojazdu AND n.podrodzaj_pojazdu IS NOT DISTINCT FROM r.podrodzaj_pojazdu AND n.przeznaczenie_pojazdu IS NOT DISTINCT FROM r.przeznaczenie_pojazdu AND n.pochodzenie_pojazdu IS NOT DISTINCT FROM r.pochodzenie_pojazdu AND n.rodzaj_tabliczki_znamionowej IS NOT DISTINCT FROM r.rodzaj_tabliczki_znamionowej AND n.sposob_produkcji IS NOT DISTINCT FROM r.sposob_produkcji AND n.rok_produkcji IS NOT DISTINCT FROM r.rok_produkcji AND n.data_pierwszej_rejestracji_w_kraju IS NOT DISTINCT FROM r.data_pierwszej_rejestracji_w_kraju AND n.data_ostatniej_rejestracji_w_kraju IS NOT DISTINCT FROM r.data_ostatniej_rejestracji_w_kraju AND n.data_rejestracji_za_granica IS NOT DISTINCT FROM r.data_rejestracji_za_granica AND n.pojemnosc_skokowa_silnika IS NOT DISTINCT FROM r.pojemnosc_skokowa_silnika AND n.stosunek_mocy_do_masy_motocykle IS NOT DISTINCT FROM r.stosunek_mocy_do_masy_motocykle AND n.moc_netto_silnika IS NOT DISTINCT FROM r.moc_netto_silnika AND n.moc_netto_silnika_hybrydowego IS NOT DISTINCT FROM r.moc_netto_silnika_hybrydowego AND n.masa_wlasna IS NOT DISTINCT FROM r.masa_wlasna AND n.masa_gotowa_do_jazdy IS NOT DISTINCT FROM r.masa_gotowa_do_jazdy AND n.dmc IS NOT DISTINCT FROM r.dmc AND n.max_dmc IS NOT DISTINCT FROM r.max_dmc AND n.dopuszczalna_ladownosc IS NOT DISTINCT FROM r.dopuszczalna_ladownosc AND n.max_ladownosc IS NOT DISTINCT FROM r.max_ladownosc AND n.dmc_zespolu IS NOT DISTINCT FROM r.dmc_zespolu AND n.liczba_osi IS NOT DISTINCT FROM r.liczba_osi AND n.dopuszczalny_nacisk_osi IS NOT DISTINCT FROM r.dopuszczalny_nacisk_osi AND n.maksymalny_nacisk_osi IS NOT DISTINCT FROM r.maksymalny_nacisk_osi AND n.max_masa_przyczepy_z_hamulcem IS NOT DISTINCT FROM r.max_masa_przyczepy_z_hamulcem AND n.max_masa_przyczepy_bez_hamulca IS NOT DISTINCT FROM r.max_masa_przyczepy_bez_hamulca AND n.liczba_miejsc_ogolem IS NOT DISTINCT FROM r.liczba_miejsc_ogolem AND n.liczba_miejsc_siedzacych IS NOT DISTINCT FROM r.liczba_miejsc_siedzacych AND n.liczba_miejsc_stojacych IS NOT DISTINCT FROM r.liczba_miejsc_stojacych AND n.rodzaj_paliwa IS NOT DISTINCT FROM r.rodzaj_paliwa AND n.paliwo_alt_1 IS NOT DISTINCT FROM r.paliwo_alt_1 AND n.paliwo_alt_2 IS NOT DISTINCT FROM r.paliwo_alt_2 AND n.srednie_zuzycie_paliwa IS NOT DISTINCT FROM r.srednie_zuzycie_paliwa AND n.poziom_emisji_co2 IS NOT DISTINCT FROM r.poziom_emisji_co2 AND n.rodzaj_zawieszenia IS NOT DISTINCT FROM r.rodzaj_zawieszenia AND n.urzadzenie_radarowe IS NOT DISTINCT FROM r.urzadzenie_radarowe AND n.hak IS NOT DISTINCT FROM r.hak AND n.kierownica_po_prawej IS NOT DISTINCT FROM r.kierownica_po_prawej AND n.kierownica_po_prawej_pierwotnie IS NOT DISTINCT FROM r.kierownica_po_prawej_pierwotnie AND n.katalizator_pochlaniacz IS NOT DISTINCT FROM r.katalizator_pochlaniacz AND n.nazwa_producenta IS NOT DISTINCT FROM r.nazwa_producenta AND n.kod_its IS NOT DISTINCT FROM r.kod_its AND n.rozstaw_kol_osi_kierowanej_pozostalych IS NOT DISTINCT FROM r.rozstaw_kol_osi_kierowanej_pozostalych AND n.max_rozstaw_kol IS NOT DISTINCT FROM r.max_rozstaw_kol AND n.avg_rozstaw_kol IS NOT DISTINCT FROM r.avg_rozstaw_kol AND n.min_rozstaw_kol IS NOT DISTINCT FROM r.min_rozstaw_kol AND n.redukcja_emisji_spalin IS NOT DISTINCT FROM r.redukcja_emisji_spalin AND n.data_pierwszej_rejestracji IS NOT DISTINCT FROM r.data_pierwszej_rejestracji AND n.rodzaj_kodowania IS NOT DISTINCT FROM r.rodzaj_kodowania AND n.kod_rodzaj_podrodzaj_przeznaczenie IS NOT DISTINCT FROM r.kod_rodzaj_podrodzaj_przeznaczenie AND n.data_wyrejestrowania_pojazdu IS NOT DISTINCT FROM r.data_wyrejestrowania_pojazdu AND n.przyczyna_wyrejestrowania_pojazdu IS NOT DISTINCT FROM r.przyczyna_wyrejestrowania_pojazdu AND n.data_wprowadzenia_danych IS NOT DISTINCT FROM r.data_wprowadzenia_danych AND n.rejestracja_wojewodztwo IS NOT DISTINCT FROM r.rejestracja_wojewodztwo AND n.rejestracja_gmina IS NOT DISTINCT FROM r.rejestracja_gmina AND n.rejestracja_powiat IS NOT DISTINCT FROM r.rejestracja_powiat AND n.wlasciciel_wojewodztwo IS NOT DISTINCT FROM r.wlasciciel_wojewodztwo AND n.wlasciciel_powiat IS NOT DISTINCT FROM r.wlasciciel_powiat AND n.wlasciciel_gmina IS NOT DISTINCT FROM r.wlasciciel_gmina AND n.wlasciciel_wojewodztwo_kod IS NOT DISTINCT FROM r.wlasciciel_wojewodztwo_kod AND n.wojewodztwo_kod IS NOT DISTINCT FROM r.wojewodztwo_kod AND n.poziom_emisji_co2_paliwo_alt_1 IS NOT DISTINCT FROM r.poziom_emisji_co2_paliwo_alt_1 THEN 'unchanged'
              ELSE 'updated' END AS kind
  FROM ranked n
  LEFT JOIN ranked p ON p.id = n.id AND p.k = n.k - 1
  LEFT JOIN vehicle_register r ON r.id = n.id),
q AS (SELECT run_date, count(*) AS n FROM flat WHERE id IS NULL GROUP BY 1),
runs AS (SELECT DISTINCT run_date FROM vehicle_lines WHERE pipeline = 'current')
SELECT runs.run_date,
       (SELECT count(*) FROM cls WHERE cls.run_date = runs.run_date AND kind = 'inserted') AS inserted,
       (SELECT count(*) FROM cls WHERE cls.run_date = runs.run_date AND kind = 'updated') AS updated,
       (SELECT count(*) FROM cls WHERE cls.run_date = runs.run_date AND kind = 'unchanged') AS unchanged,
       coalesce((SELECT n FROM q WHERE q.run_date = runs.run_date), 0) AS quarantined
FROM runs
