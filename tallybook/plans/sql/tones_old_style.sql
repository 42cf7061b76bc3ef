SELECT record_id, term FROM @with_terms(impressions)
