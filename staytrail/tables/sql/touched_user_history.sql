-- uses: touched_visitors
SELECT * FROM web_events SEMI JOIN touched_visitors USING (user_pseudo_id)
