SELECT * EXCLUDE (payload) FROM valid_feed
