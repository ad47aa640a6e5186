SELECT draft_id, address FROM completed_drafts
