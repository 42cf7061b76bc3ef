CAST(timezone('UTC', $1) + INTERVAL 7 HOUR AS DATE)
