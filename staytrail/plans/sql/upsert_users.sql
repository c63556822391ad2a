-- uses: build_users, touched_visitors
SELECT *, 'kept' AS origin FROM stored_users ANTI JOIN touched_visitors USING (user_pseudo_id)
UNION ALL
SELECT *, if(user_pseudo_id IN (SELECT user_pseudo_id FROM stored_users), 'replaced', 'added')
FROM build_users SEMI JOIN touched_visitors USING (user_pseudo_id)
