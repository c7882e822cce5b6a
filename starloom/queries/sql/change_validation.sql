SELECT * FROM judged_changes
