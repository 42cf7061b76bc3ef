-- The extracted records with their times and the forms of their search term.
WITH timed AS @with_times(impressions) SELECT * FROM @with_terms(timed)
