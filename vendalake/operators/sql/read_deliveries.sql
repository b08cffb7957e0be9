-- One row per delivery (copies of one delivery_id are identical).
SELECT DISTINCT delivery_id, platform, received_at, body, signature, token FROM deliveries
