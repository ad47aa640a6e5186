SELECT timestamp_ms, zpid, city, price, address, detail_url, zestimate, rent_zestimate,
       tax_assessed_value, price_change, 44 AS key_count
FROM completed_drafts
