SELECT * FROM table_counts
UNION ALL
SELECT 'report', least(20, count(*)) FROM joined_star
