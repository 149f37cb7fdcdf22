WITH stripped AS (
    SELECT snapshot_date, ml_num, town, county, zipcode,
           regexp_replace(last_price, '^\s+|\s+$', '', 'g') AS last_price,
           regexp_replace(original_lp, '^\s+|\s+$', '', 'g') AS original_lp,
           regexp_replace(days_on_mkt, '^\s+|\s+$', '', 'g') AS days_on_mkt,
           regexp_replace(bedrooms, '^\s+|\s+$', '', 'g') AS bedrooms,
           regexp_replace(full_baths, '^\s+|\s+$', '', 'g') AS full_baths,
           regexp_replace(half_baths, '^\s+|\s+$', '', 'g') AS half_baths,
           regexp_replace(taxes, '^\s+|\s+$', '', 'g') AS taxes,
           regexp_replace(year_built, '^\s+|\s+$', '', 'g') AS year_built
    FROM listing_history
)
SELECT snapshot_date, ml_num, town, county, zipcode,
       {{num(last_price)}} AS last_price,
       {{num(original_lp)}} AS original_lp,
       {{num(days_on_mkt)}} AS days_on_mkt,
       CAST({{num(bedrooms)}} AS INTEGER) AS bedrooms,
       CAST({{num(full_baths)}} AS INTEGER) AS full_baths,
       CAST({{num(half_baths)}} AS INTEGER) AS half_baths,
       {{num(taxes)}} AS taxes,
       CAST({{num(year_built)}} AS INTEGER) AS year_built
FROM stripped
