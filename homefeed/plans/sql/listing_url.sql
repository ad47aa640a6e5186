SELECT draft_id, detail_url FROM completed_drafts
