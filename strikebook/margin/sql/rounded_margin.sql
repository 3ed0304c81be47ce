-- Each counterpart's margin in cents.
SELECT cpty_id, floor(100 * net_margin + 0.5) / 100 AS margin_call FROM $net_margin
