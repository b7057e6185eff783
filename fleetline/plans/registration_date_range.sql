SELECT id, data_pierwszej_rejestracji_w_kraju, wojewodztwo_kod, marka, model
FROM vehicle_register WHERE data_pierwszej_rejestracji_w_kraju BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
