SELECT id, full_name, email, role, student_code, created_at FROM users WHERE role = 'student'
