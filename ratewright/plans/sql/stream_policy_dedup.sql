SELECT DISTINCT * EXCLUDE (record_id, delivered_on) FROM policy_feed
