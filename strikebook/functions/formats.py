"""Report formatting for amounts and counterparties."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def round_to_cents_sql(amount: str) -> str:
    """Return SQL for `round_to_cents`, for use in other expressions and SQL functions."""
    # `floor` returns a bigint, so skip it for amounts too large for cent precision to avoid saturation.
    return f"IF(abs({amount}) < 1e15D, floor({amount} * 100D + 0.5D) / 100D, {amount})"


def counterpart_label_sql(cpty_id: str) -> str:
    """Return SQL for `counterpart_label`."""
    return f"concat('CPTY ', lpad(string({cpty_id}), greatest(4, length(string({cpty_id}))), '0'))"


def round_to_cents(amount: str) -> Column:
    """Round the named column to cents, with ties toward +infinity: -0.125 becomes -0.12 (`round` gives -0.13)."""
    return expr(round_to_cents_sql(amount))


def counterpart_label(cpty_id: str) -> Column:
    """Format a counterparty ID as a zero-padded label, e.g. `CPTY 0007` for 7. Longer IDs are not truncated."""
    return expr(counterpart_label_sql(cpty_id))
