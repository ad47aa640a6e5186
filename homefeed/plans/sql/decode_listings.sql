SELECT msg_partition, msg_offset,
       event_time, zpid, home_status, detail_url, address, street_address, city, state, country,
       zipcode, latitude, longitude, home_type, price, currency, zestimate, rent_zestimate,
       tax_assessed_value, lot_area_value, lot_area_unit, bathrooms, bedrooms, living_area,
       days_on_site, is_featured, is_preforeclosure_auction, time_on_site,
       is_non_owner_occupied, is_premier_builder, is_site_owned, is_showcase_listing,
       img_src, has_image, broker_name, is_fsba, price_change, date_price_changed,
       open_house, price_reduction, unit, is_open_house, new_construction_type, is_new_home,
       video_count,
       is_mistyped OR (NOT is_readable AND coalesce(octet_length(payload), 0) > 0) AS is_corrupt
FROM decoded_messages
