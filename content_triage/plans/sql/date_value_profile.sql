-- Each distinct date value (NULL included) with its rows and its length.
SELECT date, count(*) AS rows, CAST(length(date) AS INTEGER) AS value_length FROM articles GROUP BY date
