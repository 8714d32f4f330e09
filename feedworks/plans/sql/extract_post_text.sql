SELECT text AS value
FROM post_texts
