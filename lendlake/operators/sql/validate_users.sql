WITH k AS (
  SELECT *,
    CASE WHEN email IS NOT NULL AND rtrim(email) <> '' THEN strip_accents(lower(rtrim(email))) END AS ek,
    CASE WHEN student_code IS NOT NULL THEN strip_accents(lower(rtrim(student_code))) END AS ck
  FROM users),
r AS (
  SELECT id, list_filter([
    CASE WHEN full_name IS NULL OR trim(full_name) = '' THEN 'null_full_name' END,
    CASE WHEN email IS NULL OR trim(email) = '' THEN 'bad_email' END,
    CASE WHEN role IS NULL OR role NOT IN ('admin', 'student') THEN 'bad_role' END,
    CASE WHEN ek IS NOT NULL AND count(*) OVER (PARTITION BY ek) > 1 THEN 'dup_email' END,
    CASE WHEN ck IS NOT NULL AND count(*) OVER (PARTITION BY ck) > 1 THEN 'dup_student_code' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM k)
SELECT id, len(reasons) = 0 AS accepted, reasons FROM r
