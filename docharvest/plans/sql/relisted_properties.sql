WITH keyed AS (
    SELECT DISTINCT trim(regexp_replace(lower(address), '\s+', ' ', 'g')) AS address_key, zipcode, ml_num
    FROM listing_history
)
SELECT address_key, zipcode, list_sort(list(ml_num)) AS ml_nums, count(*) AS listings
FROM keyed
GROUP BY address_key, zipcode
HAVING count(*) >= 2
