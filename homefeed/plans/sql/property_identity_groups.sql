SELECT zpid, property_id, property_size FROM property_groups
