SELECT DISTINCT carrier_code FROM silver_flights WHERE carrier_code IS NOT NULL
