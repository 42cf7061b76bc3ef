SELECT record_id, new_term AS term FROM @with_terms(impressions)
