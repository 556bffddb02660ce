-- The latest listing of each location.
SELECT * FROM location_listings
WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY listing_id DESC) = 1
