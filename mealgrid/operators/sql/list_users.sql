-- Every user ranked by username (binary), then id.
SELECT row_number() OVER (ORDER BY username COLLATE "binary", user_id) AS rank, * FROM users
