SELECT execution_date, playlist_id FROM {walked_pages} GROUP BY ALL HAVING NOT bool_or(outcome = 'unanswered')
