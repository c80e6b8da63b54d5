SELECT * FROM joined_star
