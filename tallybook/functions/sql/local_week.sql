CAST(date_trunc('week', @local_day($1)) AS DATE)
