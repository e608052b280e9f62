-- Each viewer under the label made from their id.
SELECT user_id, printf('user_%03d', user_id) AS label, age_group, region FROM users
