-- The margin report.
SELECT $counterpart_name AS counterpart, margin_call FROM $rounded_margin
