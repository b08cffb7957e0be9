-- Paid, pending and cancelled flags from free-text status.
SELECT id, status,
  coalesce(lower(status) LIKE '%paid%' OR lower(status) LIKE '%aprovado%' OR lower(status) LIKE '%completed%', false) AS is_paid,
  coalesce(lower(status) LIKE '%pending%' OR lower(status) LIKE '%pendente%', false) AS is_pending,
  coalesce(lower(status) LIKE '%cancelled%' OR lower(status) LIKE '%cancelado%' OR lower(status) LIKE '%failed%', false) AS is_cancelled
FROM sales_events
