SELECT entry.key AS json_key,
       CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string'
            ELSE lower(entry.type) END AS json_type,
       json_key IN (
         'timestamp', 'zpid', 'homeStatus', 'detailUrl', 'address', 'streetAddress',
         'city', 'state', 'country', 'zipcode', 'latitude', 'longitude', 'homeType',
         'price', 'currency', 'zestimate', 'rentZestimate', 'taxAssessedValue',
         'lotAreaValue', 'lotAreaUnit', 'bathrooms', 'bedrooms', 'livingArea',
         'daysOnSite', 'isFeatured', 'isPreforeclosureAuction', 'timeOnSite',
         'isNonOwnerOccupied', 'isPremierBuilder', 'isSiteOwned', 'isShowcaseListing',
         'imgSrc', 'hasImage', 'brokerName', 'listingSubType.is_FSBA', 'priceChange',
         'datePriceChanged', 'openHouse', 'priceReduction', 'unit',
         'listingSubType.is_openHouse', 'newConstructionType',
         'listingSubType.is_newHome', 'videoCount'
       ) AS is_known,
       count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (SELECT * FROM message_texts WHERE json_type(doc) = 'OBJECT'), json_each(doc) entry
GROUP BY ALL
