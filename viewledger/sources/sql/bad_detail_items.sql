SELECT call_id, item_no, video_id, problem FROM {detail_items} WHERE problem IS NOT NULL
