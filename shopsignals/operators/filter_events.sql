-- Event rows whose type is exactly view, cart or purchase, repeats kept.
SELECT * FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase')
