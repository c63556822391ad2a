-- uses: key_events
SELECT * FROM web_events SEMI JOIN key_events USING (user_pseudo_id)
