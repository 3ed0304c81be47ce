"""Explicit schemas for the stored tables. Schema inference is never used."""

from collections.abc import Mapping

TEXT_LINES = {"line_id": "bigint", "file_name": "string", "line_text": "string"}
VENDOR_CODES = {
    "product_id": "string",
    "product_name": "string",
    "legal_product_group": "string",
}
PRODUCT_MAP = {"product": "string", "file_prefix": "string"}
CLOSING_PRICES = {
    "equity": "string",
    "price_date": "date",
    "price": "double",
    "loaded_at": "timestamp",
}

TERMS = {
    "product": "string",
    "underlying": "string",
    "call_put": "string",
    "expiry": "date",
    "strike": "double",
    "exchange_code": "string",
    "currency": "string",
    "lot_size": "double",
}
INSTRUMENTS = {"instrument_id": "bigint", **TERMS}

TICKET = {
    "buyer_id": "bigint",
    "seller_id": "bigint",
    "volume": "int",
    "instrument_id": "bigint",
}
DEALS = {
    "deal_id": "bigint",
    **TICKET,
    **TERMS,
    "premium": "double",
    "traded_at": "timestamp",
    "booked_at": "timestamp",
}
DEAL_EVENTS = {
    "event_id": "bigint",
    "deal_id": "bigint",
    "event_kind": "string",
    **TICKET,
    "note": "string",
    "event_at": "timestamp",
    "received_at": "timestamp",
}
COUNTERPARTS = {
    "cpty_id": "bigint",
    "cpty_name": "string",
    "parent_id": "bigint",
    "collateral": "double",
    "daily_limit": "bigint",
}
MARGIN_TERMS = {
    "cpty_id": "bigint",
    "threshold": "double",
    "minimum_transfer": "double",
}

TABLES = {
    "series_lines": TEXT_LINES,
    "price_lines": TEXT_LINES,
    "vendor_codes": VENDOR_CODES,
    "product_map": PRODUCT_MAP,
    "instruments": INSTRUMENTS,
    "closing_prices": CLOSING_PRICES,
    "deals": DEALS,
    "deal_events": DEAL_EVENTS,
    "counterparts": COUNTERPARTS,
    "margin_terms": MARGIN_TERMS,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert `schema` to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
