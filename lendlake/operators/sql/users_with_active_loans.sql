SELECT u.* FROM users u
WHERE EXISTS (SELECT 1 FROM loans l WHERE l.user_id = u.id AND l.status = 'active')
