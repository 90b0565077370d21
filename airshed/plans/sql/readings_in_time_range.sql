-- The readings of 2022.
SELECT * FROM readings WHERE year(date_time) = 2022
