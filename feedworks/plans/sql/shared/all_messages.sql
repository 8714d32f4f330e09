-- The messages of all five topics.
SELECT 'case_messages' AS feed, * FROM case_messages
UNION ALL SELECT 'regional_messages' AS feed, * FROM regional_messages
UNION ALL SELECT 'geocode_messages' AS feed, * FROM geocode_messages
UNION ALL SELECT 'post_messages' AS feed, * FROM post_messages
UNION ALL SELECT 'card_messages' AS feed, * FROM card_messages
