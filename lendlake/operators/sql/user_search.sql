SELECT * FROM users
WHERE coalesce(contains(strip_accents(lower(full_name)), strip_accents(lower('$user_term'))), false)
   OR coalesce(contains(strip_accents(lower(email)), strip_accents(lower('$user_term'))), false)
   OR coalesce(contains(strip_accents(lower(student_code)), strip_accents(lower('$student_code'))), false)
