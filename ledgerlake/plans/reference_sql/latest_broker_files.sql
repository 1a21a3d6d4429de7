-- Newest brokerage file per owner and feed.
SELECT owner_id, feed, file_id, file_name, modified_at FROM broker_files
QUALIFY row_number() OVER (PARTITION BY owner_id, feed ORDER BY modified_at DESC, file_name, file_id) = 1
