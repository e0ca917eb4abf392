-- Articles as read back from CSV: the same rows and values under the declared names.
SELECT title, text, subject, date FROM articles
