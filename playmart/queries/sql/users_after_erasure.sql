SELECT * FROM users
ANTI JOIN erasure_requests ON nullif(users.user_id, '') = erasure_requests.user_id
