WITH l AS (
  SELECT line_id, run_date, window_to, line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END::JSON AS j
  FROM vehicle_lines WHERE true),
a AS (SELECT *, json_extract(j, '$.attributes') AS att, json_extract(j, '$.links') AS lnk FROM l),
flat AS (
  SELECT line_id, run_date, window_to, line,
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
versions AS (SELECT id, run_date, window_to, line, min(line_id) AS line_id, any_value(type) AS type, any_value(link_self) AS link_self, any_value(marka) AS marka, any_value(kategoria_pojazdu) AS kategoria_pojazdu, any_value(typ_attr) AS typ_attr, any_value(model) AS model, any_value(wariant) AS wariant, any_value(wersja) AS wersja, any_value(rodzaj_pojazdu) AS rodzaj_pojazdu, any_value(podrodzaj_pojazdu) AS podrodzaj_pojazdu, any_value(przeznaczenie_pojazdu) AS przeznaczenie_pojazdu, any_value(pochodzenie_pojazdu) AS pochodzenie_pojazdu, any_value(rodzaj_tabliczki_znamionowej) AS rodzaj_tabliczki_znamionowej, any_value(sposob_produkcji) AS sposob_produkcji, any_value(rok_produkcji) AS rok_produkcji, any_value(data_pierwszej_rejestracji_w_kraju) AS data_pierwszej_rejestracji_w_kraju, any_value(data_ostatniej_rejestracji_w_kraju) AS data_ostatniej_rejestracji_w_kraju, any_value(data_rejestracji_za_granica) AS data_rejestracji_za_granica, any_value(pojemnosc_skokowa_silnika) AS pojemnosc_skokowa_silnika, any_value(stosunek_mocy_do_masy_motocykle) AS stosunek_mocy_do_masy_motocykle, any_value(moc_netto_silnika) AS moc_netto_silnika, any_value(moc_netto_silnika_hybrydowego) AS moc_netto_silnika_hybrydowego, any_value(masa_wlasna) AS masa_wlasna, any_value(masa_gotowa_do_jazdy) AS masa_gotowa_do_jazdy, any_value(dmc) AS dmc, any_value(max_dmc) AS max_dmc, any_value(dopuszczalna_ladownosc) AS dopuszczalna_ladownosc, any_value(max_ladownosc) AS max_ladownosc, any_value(dmc_zespolu) AS dmc_zespolu, any_value(liczba_osi) AS liczba_osi, any_value(dopuszczalny_nacisk_osi) AS dopuszczalny_nacisk_osi, any_value(maksymalny_nacisk_osi) AS maksymalny_nacisk_osi, any_value(max_masa_przyczepy_z_hamulcem) AS max_masa_przyczepy_z_hamulcem, any_value(max_masa_przyczepy_bez_hamulca) AS max_masa_przyczepy_bez_hamulca, any_value(liczba_miejsc_ogolem) AS liczba_miejsc_ogolem, any_value(liczba_miejsc_siedzacych) AS liczba_miejsc_siedzacych, any_value(liczba_miejsc_stojacych) AS liczba_miejsc_stojacych, any_value(rodzaj_paliwa) AS rodzaj_paliwa, any_value(paliwo_alt_1) AS paliwo_alt_1, any_value(paliwo_alt_2) AS paliwo_alt_2, any_value(srednie_zuzycie_paliwa) AS srednie_zuzycie_paliwa, any_value(poziom_emisji_co2) AS poziom_emisji_co2, any_value(rodzaj_zawieszenia) AS rodzaj_zawieszenia, any_value(urzadzenie_radarowe) AS urzadzenie_radarowe, any_value(hak) AS hak, any_value(kierownica_po_prawej) AS kierownica_po_prawej, any_value(kierownica_po_prawej_pierwotnie) AS kierownica_po_prawej_pierwotnie, any_value(katalizator_pochlaniacz) AS katalizator_pochlaniacz, any_value(nazwa_producenta) AS nazwa_producenta, any_value(kod_its) AS kod_its, any_value(rozstaw_kol_osi_kierowanej_pozostalych) AS rozstaw_kol_osi_kierowanej_pozostalych, any_value(max_rozstaw_kol) AS max_rozstaw_kol, any_value(avg_rozstaw_kol) AS avg_rozstaw_kol, any_value(min_rozstaw_kol) AS min_rozstaw_kol, any_value(redukcja_emisji_spalin) AS redukcja_emisji_spalin, any_value(data_pierwszej_rejestracji) AS data_pierwszej_rejestracji, any_value(rodzaj_kodowania) AS rodzaj_kodowania, any_value(kod_rodzaj_podrodzaj_przeznaczenie) AS kod_rodzaj_podrodzaj_przeznaczenie, any_value(data_wyrejestrowania_pojazdu) AS data_wyrejestrowania_pojazdu, any_value(przyczyna_wyrejestrowania_pojazdu) AS przyczyna_wyrejestrowania_pojazdu, any_value(data_wprowadzenia_danych) AS data_wprowadzenia_danych, any_value(rejestracja_wojewodztwo) AS rejestracja_wojewodztwo, any_value(rejestracja_gmina) AS rejestracja_gmina, any_value(rejestracja_powiat) AS rejestracja_powiat, any_value(wlasciciel_wojewodztwo) AS wlasciciel_wojewodztwo, any_value(wlasciciel_powiat) AS wlasciciel_powiat, any_value(wlasciciel_gmina) AS wlasciciel_gmina, any_value(wlasciciel_wojewodztwo_kod) AS wlasciciel_wojewodztwo_kod, any_value(wojewodztwo_kod) AS wojewodztwo_kod, any_value(poziom_emisji_co2_paliwo_alt_1) AS poziom_emisji_co2_paliwo_alt_1
             FROM flat WHERE id IS NOT NULL GROUP BY id, run_date, window_to, line),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date, window_to, line) AS k FROM versions),
pairs AS (SELECT c.id, p.line_id AS from_line_id, c.line_id AS to_line_id,
                 list_sort(list_filter([CASE WHEN c.type IS DISTINCT FROM p.type THEN 'type' END, CASE WHEN c.link_self IS DISTINCT FROM p.link_self THEN 'link_self' END, CASE WHEN c.marka IS DISTINCT FROM p.marka THEN 'marka' END, CASE WHEN c.kategoria_pojazdu IS DISTINCT FROM p.kategoria_pojazdu THEN 'kategoria_pojazdu' END, CASE WHEN c.typ_attr IS DISTINCT FROM p.typ_attr THEN 'typ_attr' END, CASE WHEN c.model IS DISTINCT FROM p.model THEN 'model' END, CASE WHEN c.wariant IS DISTINCT FROM p.wariant THEN 'wariant' END, CASE WHEN c.wersja IS DISTINCT FROM p.wersja THEN 'wersja' END, CASE WHEN c.rodzaj_pojazdu IS DISTINCT FROM p.rodzaj_pojazdu THEN 'rodzaj_pojazdu' END, CASE WHEN c.podrodzaj_pojazdu IS DISTINCT FROM p.podrodzaj_pojazdu THEN 'podrodzaj_pojazdu' END, CASE WHEN c.przeznaczenie_pojazdu IS DISTINCT FROM p.przeznaczenie_pojazdu THEN 'przeznaczenie_pojazdu' END, CASE WHEN c.pochodzenie_pojazdu IS DISTINCT FROM p.pochodzenie_pojazdu THEN 'pochodzenie_pojazdu' END, CASE WHEN c.rodzaj_tabliczki_znamionowej IS DISTINCT FROM p.rodzaj_tabliczki_znamionowej THEN 'rodzaj_tabliczki_znamionowej' END, CASE WHEN c.sposob_produkcji IS DISTINCT FROM p.sposob_produkcji THEN 'sposob_produkcji' END, CASE WHEN c.rok_produkcji IS DISTINCT FROM p.rok_produkcji THEN 'rok_produkcji' END, CASE WHEN c.data_pierwszej_rejestracji_w_kraju IS DISTINCT FROM p.data_pierwszej_rejestracji_w_kraju THEN 'data_pierwszej_rejestracji_w_kraju' END, CASE WHEN c.data_ostatniej_rejestracji_w_kraju IS DISTINCT FROM p.data_ostatniej_rejestracji_w_kraju THEN 'data_ostatniej_rejestracji_w_kraju' END, CASE WHEN c.data_rejestracji_za_granica IS DISTINCT FROM p.data_rejestracji_za_granica THEN 'data_rejestracji_za_granica' END, CASE WHEN c.pojemnosc_skokowa_silnika IS DISTINCT FROM p.pojemnosc_skokowa_silnika THEN 'pojemnosc_skokowa_silnika' END, CASE WHEN c.stosunek_mocy_do_masy_motocykle IS DISTINCT FROM p.stosunek_mocy_do_masy_motocykle THEN 'stosunek_mocy_do_masy_motocykle' END, CASE WHEN c.moc_netto_silnika IS DISTINCT FROM p.moc_netto_silnika THEN 'moc_netto_silnika' END, CASE WHEN c.moc_netto_silnika_hybrydowego IS DISTINCT FROM p.moc_netto_silnika_hybrydowego THEN 'moc_netto_silnika_hybrydowego' END, CASE WHEN c.masa_wlasna IS DISTINCT FROM p.masa_wlasna THEN 'masa_wlasna' END, CASE WHEN c.masa_gotowa_do_jazdy IS DISTINCT FROM p.masa_gotowa_do_jazdy THEN 'masa_gotowa_do_jazdy' END, CASE WHEN c.dmc IS DISTINCT FROM p.dmc THEN 'dmc' END, CASE WHEN c.max_dmc IS DISTINCT FROM p.max_dmc THEN 'max_dmc' END, CASE WHEN c.dopuszczalna_ladownosc IS DISTINCT FROM p.dopuszczalna_ladownosc THEN 'dopuszczalna_ladownosc' END, CASE WHEN c.max_ladownosc IS DISTINCT FROM p.max_ladownosc THEN 'max_ladownosc' END, CASE WHEN c.dmc_zespolu IS DISTINCT FROM p.dmc_zespolu THEN 'dmc_zespolu' END, CASE WHEN c.liczba_osi IS DISTINCT FROM p.liczba_osi THEN 'liczba_osi' END, CASE WHEN c.dopuszczalny_nacisk_osi IS DISTINCT FROM p.dopuszczalny_nacisk_osi THEN 'dopuszczalny_nacisk_osi' END, CASE WHEN c.maksymalny_nacisk_osi IS DISTINCT FROM p.maksymalny_nacisk_osi THEN 'maksymalny_nacisk_osi' END, CASE WHEN c.max_masa_przyczepy_z_hamulcem IS DISTINCT FROM p.max_masa_przyczepy_z_hamulcem THEN 'max_masa_przyczepy_z_hamulcem' END, CASE WHEN c.max_masa_przyczepy_bez_hamulca IS DISTINCT FROM p.max_masa_przyczepy_bez_hamulca THEN 'max_masa_przyczepy_bez_hamulca' END, CASE WHEN c.liczba_miejsc_ogolem IS DISTINCT FROM p.liczba_miejsc_ogolem THEN 'liczba_miejsc_ogolem' END, CASE WHEN c.liczba_miejsc_siedzacych IS DISTINCT FROM p.liczba_miejsc_siedzacych THEN 'liczba_miejsc_siedzacych' END, CASE WHEN c.liczba_miejsc_stojacych IS DISTINCT FROM p.liczba_miejsc_stojacych THEN 'liczba_miejsc_stojacych' END, CASE WHEN c.rodzaj_paliwa IS DISTINCT FROM p.rodzaj_paliwa THEN 'rodzaj_paliwa' END, CASE WHEN c.paliwo_alt_1 IS DISTINCT FROM p.paliwo_alt_1 THEN 'paliwo_alt_1' END, CASE WHEN c.paliwo_alt_2 IS DISTINCT FROM p.paliwo_alt_2 THEN 'paliwo_alt_2' END, CASE WHEN c.srednie_zuzycie_paliwa IS DISTINCT FROM p.srednie_zuzycie_paliwa THEN 'srednie_zuzycie_paliwa' END, CASE WHEN c.poziom_emisji_co2 IS DISTINCT FROM p.poziom_emisji_co2 THEN 'poziom_emisji_co2' END, CASE WHEN c.rodzaj_zawieszenia IS DISTINCT FROM p.rodzaj_zawieszenia THEN 'rodzaj_zawieszenia' END, CASE WHEN c.urzadzenie_radarowe IS DISTINCT FROM p.urzadzenie_radarowe THEN 'urzadzenie_radarowe' END, CASE WHEN c.hak IS DISTINCT FROM p.hak THEN 'hak' END, CASE WHEN c.kierownica_po_prawej IS DISTINCT FROM p.kierownica_po_prawej THEN 'kierownica_po_prawej' END, CASE WHEN c.kierownica_po_prawej_pierwotnie IS DISTINCT FROM p.kierownica_po_prawej_pierwotnie THEN 'kierownica_po_prawej_pierwotnie' END, CASE WHEN c.katalizator_pochlaniacz IS DISTINCT FROM p.katalizator_pochlaniacz THEN 'katalizator_pochlaniacz' END, CASE WHEN c.nazwa_producenta IS DISTINCT FROM p.nazwa_producenta THEN 'nazwa_producenta' END, CASE WHEN c.kod_its IS DISTINCT FROM p.kod_its THEN 'kod_its' END, CASE WHEN c.rozstaw_kol_osi_kierowanej_pozostalych IS DISTINCT FROM p.rozstaw_kol_osi_kierowanej_pozostalych THEN 'rozstaw_kol_osi_kierowanej_pozostalych' END, CASE WHEN c.max_rozstaw_kol IS DISTINCT FROM p.max_rozstaw_kol THEN 'max_rozstaw_kol' END, CASE WHEN c.avg_rozstaw_kol IS DISTINCT FROM p.avg_rozstaw_kol THEN 'avg_rozstaw_kol' END, CASE WHEN c.min_rozstaw_kol IS DISTINCT FROM p.min_rozstaw_kol THEN 'min_rozstaw_kol' END, CASE WHEN c.redukcja_emisji_spalin IS DISTINCT FROM p.redukcja_emisji_spalin THEN 'redukcja_emisji_spalin' END, CASE WHEN c.data_pierwszej_rejestracji IS DISTINCT FROM p.data_pierwszej_rejestracji THEN 'data_pierwszej_rejestracji' END, CASE WHEN c.rodzaj_kodowania IS DISTINCT FROM p.rodzaj_kodowania THEN 'rodzaj_kodowania' END, CASE WHEN c.kod_rodzaj_podrodzaj_przeznaczenie IS DISTINCT FROM p.kod_rodzaj_podrodzaj_przeznaczenie THEN 'kod_rodzaj_podrodzaj_przeznaczenie' END, CASE WHEN c.data_wyrejestrowania_pojazdu IS DISTINCT FROM p.data_wyrejestrowania_pojazdu THEN 'data_wyrejestrowania_pojazdu' END, CASE WHEN c.przyczyna_wyrejestrowania_pojazdu IS DISTINCT FROM p.przyczyna_wyrejestrowania_pojazdu THEN 'przyczyna_wyrejestrowania_pojazdu' END, CASE WHEN c.data_wprowadzenia_danych IS DISTINCT FROM p.data_wprowadzenia_danych THEN 'data_wprowadzenia_danych' END, CASE WHEN c.rejestracja_wojewodztwo IS DISTINCT FROM p.rejestracja_wojewodztwo THEN 'rejestracja_wojewodztwo' END, CASE WHEN c.rejestracja_gmina IS DISTINCT FROM p.rejestracja_gmina THEN 'rejestracja_gmina' END, CASE WHEN c.rejestracja_powiat IS DISTINCT FROM p.rejestracja_powiat THEN 'rejestracja_powiat' END, CASE WHEN c.wlasciciel_wojewodztwo IS DISTINCT FROM p.wlasciciel_wojewodztwo THEN 'wlasciciel_wojewodztwo' END, CASE WHEN c.wlasciciel_powiat IS DISTINCT FROM p.wlasciciel_powiat THEN 'wlasciciel_powiat' END, CASE WHEN c.wlasciciel_gmina IS DISTINCT FROM p.wlasciciel_gmina THEN 'wlasciciel_gmina' END, CASE WHEN c.wlasciciel_wojewodztwo_kod IS DISTINCT FROM p.wlasciciel_wojewodztwo_kod THEN 'wlasciciel_wojewodztwo_kod' END, CASE WHEN c.wojewodztwo_kod IS DISTINCT FROM p.wojewodztwo_kod THEN 'wojewodztwo_kod' END, CASE WHEN c.poziom_emisji_co2_paliwo_alt_1 IS DISTINCT FROM p.poziom_emisji_co2_paliwo_alt_1 THEN 'poziom_emisji_co2_paliwo_alt_1' END], lambda x: x IS NOT NULL)) AS changed_columns
          FROM ranked c JOIN ranked p ON p.id = c.id AND p.k = c.k - 1)
SELECT * FROM pairs WHERE len(changed_columns) > 0
