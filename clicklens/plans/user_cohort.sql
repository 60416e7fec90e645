-- Users meeting each valid task's age, gender, profession and city filters.
SELECT p.task_id, u.user_id
FROM user_info u
JOIN {{task_params}} p
  ON p.valid
 AND (p.age_lo IS NULL OR coalesce(u.age BETWEEN p.age_lo AND p.age_hi, false))
 AND (p.genders IS NULL OR coalesce(list_contains(p.genders, u.sex), false))
 AND (p.professionals IS NULL OR coalesce(list_contains(p.professionals, u.professional), false))
 AND (p.cities IS NULL OR coalesce(list_contains(p.cities, u.city), false))
WHERE u.user_id IS NOT NULL
