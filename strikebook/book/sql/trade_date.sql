-- An expression: the UTC date of traded_at.
make_timestamp(epoch_us(traded_at))::DATE
