-- The margin report by the corrected method, beside the standard calls.
SELECT
    $counterpart_name AS counterpart, floor(100 * total_change + 0.5) / 100 AS margin_call,
    standard.margin_call AS original_call
FROM $margin_attribution AS corrected LEFT JOIN $rounded_margin AS standard USING (cpty_id)
