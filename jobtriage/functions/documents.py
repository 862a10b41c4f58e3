"""SQL predicates for quote and invoice states.

Statuses are lowercased but not trimmed before comparison. A null status or flag never matches.
"""

from __future__ import annotations

from jobtriage import vocabulary
from jobtriage.functions.sql import is_in
from jobtriage.functions.text import lower_text

_QUOTE_STATUS = lower_text("quote_status")
_INVOICE_STATUS = lower_text("invoice_status")

QUOTE_IS_DRAFT = is_in(_QUOTE_STATUS, vocabulary.DOCUMENT_DRAFT)
QUOTE_IS_SENT = is_in(_QUOTE_STATUS, vocabulary.QUOTE_SENT)
QUOTE_WAS_SENT = is_in(_QUOTE_STATUS, vocabulary.QUOTE_EVER_SENT)
# The flag is the source of truth for approval, because the status can contradict it.
QUOTE_IS_APPROVED = "is_approved IS TRUE"
# A deleted quote still counts as money at risk, but is no longer considered open.
QUOTE_IS_AT_RISK = f"({QUOTE_IS_SENT} AND is_approved IS NOT TRUE)"
QUOTE_IS_OPEN = f"({QUOTE_IS_AT_RISK} AND is_deleted IS NOT TRUE)"
QUOTE_OPEN_SINCE = (
    f"if({QUOTE_IS_OPEN}, coalesce(issued_timestamp, last_quote_event_ts), NULL)"
)

INVOICE_IS_DRAFT = is_in(_INVOICE_STATUS, vocabulary.DOCUMENT_DRAFT)
INVOICE_IS_SENT = is_in(_INVOICE_STATUS, vocabulary.INVOICE_SENT)
INVOICE_WAS_SENT = is_in(_INVOICE_STATUS, vocabulary.INVOICE_EVER_SENT)
INVOICE_IS_OVERDUE = "is_overdue IS TRUE"
# Features require a recorded payment. The rules and the funnel also accept a 'paid' status.
INVOICE_HAS_PAYMENT = "paid_timestamp IS NOT NULL"
INVOICE_IS_SETTLED = f"({_INVOICE_STATUS} = 'paid' OR {INVOICE_HAS_PAYMENT})"
INVOICE_IS_AT_RISK = f"({INVOICE_IS_SENT} AND paid_timestamp IS NULL)"
