SELECT draft_id, price, zestimate, rent_zestimate, tax_assessed_value, price_change
FROM completed_drafts
