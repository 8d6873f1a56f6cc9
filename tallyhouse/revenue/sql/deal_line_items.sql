-- uses: deal_items_by_state
SELECT * EXCLUDE (mirror_state, start_date) FROM deal_items_by_state WHERE mirror_state = 'stored'
