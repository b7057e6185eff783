SELECT id, wojewodztwo_kod, marka, model, data_pierwszej_rejestracji_w_kraju
FROM vehicle_register WHERE wojewodztwo_kod IN ('02', '14')
