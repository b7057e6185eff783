SELECT id, marka, model, rodzaj_paliwa, wojewodztwo_kod FROM vehicle_register
