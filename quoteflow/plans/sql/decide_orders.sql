WITH RECURSIVE {valid_orders}, {allocation}
SELECT a.order_id, a.in_stock, o.accepted,
       CASE WHEN a.in_stock AND o.accepted THEN 'approved' ELSE 'rejected' END AS state,
       CASE WHEN a.in_stock AND o.accepted THEN NULL
            WHEN NOT a.in_stock THEN 'out_of_stock' ELSE 'declined' END AS reject_reason
FROM allocation a JOIN valid_orders o ON o.order_id = a.order_id
