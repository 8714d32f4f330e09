SELECT * REPLACE (timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to)
FROM travel_versions
