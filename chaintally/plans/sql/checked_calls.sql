-- Each node call once, with its outcome.
SELECT DISTINCT request_id, rpc_method, block_number,
       CASE WHEN json_valid(reply_body) THEN reply_body::JSON END AS body,
       CASE WHEN reply_body IS NULL THEN 'no_reply'
            WHEN body IS NULL OR json_type(body) <> 'OBJECT' THEN 'unreadable'
            WHEN json_type(body, '$.error') <> 'NULL' THEN 'error'
            WHEN coalesce(json_type(body, '$.result'), 'NULL') = 'NULL' THEN 'empty'
            ELSE 'ok' END AS outcome
FROM node_replies
