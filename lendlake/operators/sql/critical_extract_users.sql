SELECT * FROM users WHERE is_locked = false
