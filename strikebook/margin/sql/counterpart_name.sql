-- An expression: how reports name the counterpart cpty_id.
'CPTY ' || repeat('0', 4 - length(cpty_id::VARCHAR)) || cpty_id
