CASE WHEN regexp_full_match($1, '[0-9]{8}T([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]') AND $1 >= '0001'
     THEN try_strptime($1, '%Y%m%dT%H%M%S') END
