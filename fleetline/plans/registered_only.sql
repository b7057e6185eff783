SELECT id, data_wyrejestrowania_pojazdu, przyczyna_wyrejestrowania_pojazdu, wojewodztwo_kod, marka, model
FROM vehicle_register WHERE data_wyrejestrowania_pojazdu IS NULL
