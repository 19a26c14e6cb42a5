-- The years that have a victim, newest first.
SELECT year, (row_number() OVER (ORDER BY year DESC))::INT AS year_position
FROM dated_victims GROUP BY year
