SELECT * EXCLUDE (verdict) FROM valid_changes
