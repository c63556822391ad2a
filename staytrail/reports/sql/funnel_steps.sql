SELECT * FROM (VALUES (1, 'page_view'), (2, 'view_item_list'), (3, 'add_to_cart'), (4, 'purchase')) AS steps (step_no, step)
