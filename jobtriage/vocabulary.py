"""Constants for triage categories, entity statuses and event names."""

NO_ACTION = "NoAction"
COLD = "Cold"
FOLLOW_UP = "Require Follow Up"
URGENT = "Urgent"

# Categories in ascending order of priority. A category's index is its `target` code.
CATEGORIES = (NO_ACTION, COLD, FOLLOW_UP, URGENT)
ACTIONABLE_CATEGORIES = (URGENT, FOLLOW_UP)

# Per-category column names in scored tables and weight tables, in `CATEGORIES` order.
PROBABILITY_COLUMNS = ("prob_null", "prob_cold", "prob_followup", "prob_urgent")
WEIGHT_COLUMNS = ("no_action", "cold", "follow_up", "urgent")

# Job statuses, in lower case.
JOB_CANCELLED = ("cancelled", "canceled")
JOB_CLOSED = ("done", "completed", "cancelled", "canceled")
JOB_WORK_DONE = ("done", "work completed", "invoiced", "completed")
JOB_NOT_STARTED = ("new", "quoted", "confirmed", "")
# Every job status referenced by a rule or feature. All other statuses are treated identically.
KNOWN_JOB_STATUSES = tuple(
    dict.fromkeys((*JOB_NOT_STARTED, *JOB_WORK_DONE, *JOB_CLOSED, "paid"))
)

# Quote and invoice statuses, in lower case.
DOCUMENT_DRAFT = ("draft", "created")
QUOTE_SENT = ("sent", "issued")
QUOTE_EVER_SENT = ("sent", "issued", "approved", "rejected")
INVOICE_SENT = ("sent", "issued", "overdue")
INVOICE_EVER_SENT = ("sent", "issued", "overdue", "paid")

# Front-end action categories that are counted separately. Values must match exactly.
ACTION_CATEGORIES = (
    "Workflow Management",
    "Quote Sent",
    "Invoice Sent",
    "Estimate Sent",
    "Appointment Created",
    "New Job Created",
    "Note Added",
    "Payment Receipt Sent",
)
