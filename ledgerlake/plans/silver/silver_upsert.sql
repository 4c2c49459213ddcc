SELECT * EXCLUDE (is_delivered, is_contested, wins),
    CASE WHEN NOT is_delivered THEN 'KEPT' WHEN is_contested THEN 'UPDATED' ELSE 'INSERTED' END AS merge_action
FROM ${silver_history_and_delivery}
WHERE wins
