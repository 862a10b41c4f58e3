"""Job features, defined as SQL expressions over job state and account engagement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobtriage.functions.keys import JOB_KEY, format_key
from jobtriage.functions.sql import to_select_exprs, case_when, flag, literal, is_in
from jobtriage.operators.engagement import category_count_exprs
from jobtriage.operators.tables import constant_table
from jobtriage.sources.storage import Scratch, run_concurrently
from jobtriage.vocabulary import JOB_CANCELLED


def _passthrough_exprs(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _flag_exprs(*names: str) -> dict[str, str]:
    return {name: flag(name) for name in names}


def _log_exprs(*names: str) -> dict[str, str]:
    """Log-transform amounts, which span orders of magnitude, to better suit a linear model."""
    return {f"log_{name}": f"log1p(greatest(double({name}), 0))" for name in names}


def _zero_fill_exprs(*names: str) -> dict[str, str]:
    return {name: f"coalesce({name}, 0)" for name in names}


# Job milestones in lifecycle order. A job's stage is the 1-based index of the furthest one reached.
_STAGES = (
    "has_estimate",
    "has_quote",
    "has_approved_quote",
    "has_appointment",
    "has_invoice",
    "has_paid_invoice",
)
_PRESENCE = ("has_quote", "has_invoice", "has_appointment", "has_estimate")

RECENCY = {
    "days_since_created": "age_days",
    **_passthrough_exprs(
        "days_since_last_job_event", "days_since_last_activity", "days_since_quote_sent"
    ),
    **_passthrough_exprs("staleness_bucket"),
}

FREQUENCY = _passthrough_exprs(
    "quote_count",
    "invoice_count",
    "appointment_count",
    "estimate_count",
    "total_entity_count",
)

FINANCIAL = {
    **_passthrough_exprs("max_quote_total", "sum_quote_total"),
    **_flag_exprs("has_approved_quote"),
    **_passthrough_exprs("max_invoice_total", "sum_invoice_total"),
    **_flag_exprs("has_paid_invoice", "has_overdue_invoice"),
    **_passthrough_exprs(
        "overdue_amount", "unpaid_invoice_amount", "sent_quote_amount", "money_at_risk"
    ),
    **_log_exprs(
        "max_quote_total", "sum_quote_total", "max_invoice_total", "sum_invoice_total"
    ),
    **_log_exprs("money_at_risk", "overdue_amount"),
}

LIFECYCLE = {
    **_flag_exprs(*_PRESENCE),
    "has_any_entity": flag("has_engagement"),
    "completeness_score": " + ".join(
        map(flag, (*_STAGES, "last_quote_sent_ts IS NOT NULL"))
    ),
    "lifecycle_stage": case_when(
        ((stage, str(_STAGES.index(stage) + 1)) for stage in reversed(_STAGES)),
        otherwise="0",
    ),
    **_flag_exprs(
        "has_draft_quote", "has_sent_quote", "has_draft_invoice", "has_sent_invoice"
    ),
}

BEHAVIOUR = {
    **_flag_exprs("has_emergency_language", "status_indicates_done"),
    "status_is_cancelled": flag(is_in("exact_status", JOB_CANCELLED)),
    "status_is_new": flag("exact_status = 'new'"),
    "status_is_quoted": flag("exact_status = 'quoted'"),
    "status_is_confirmed": flag("exact_status = 'confirmed'"),
    "status_mismatch": flag("exact_status = 'new' AND has_engagement"),
    **_flag_exprs("has_future_appointment"),
    "work_done_no_invoice": flag("status_indicates_done AND NOT has_invoice"),
    **_flag_exprs("approved_no_next_step", "estimate_no_quote"),
    **_flag_exprs("draft_quote_unsent", "draft_invoice_unsent"),
}

CONVERSION = {
    **_flag_exprs("has_customer"),
    "estimate_to_quote": flag("has_estimate AND has_quote"),
    "quote_to_invoice": flag("has_quote AND has_invoice"),
}

# Named by frequency rank, so the feature matrix schema never depends on the data.
LEAD_SOURCE_FLAGS = tuple(f"lead_source_{rank}" for rank in range(1, 6))

ENGAGEMENT = {
    **_zero_fill_exprs("fe_total_action_count", "fe_distinct_action_categories"),
    **_zero_fill_exprs("fe_days_since_last_action", "fe_action_velocity"),
    "fe_has_any_action": flag("fe_total_action_count > 0"),
}

EXTRAS = {
    **_passthrough_exprs("days_since_invoice_sent"),
    "entity_kind_count": " + ".join(map(flag, _PRESENCE)),
    **_zero_fill_exprs(*category_count_exprs()),
}

_JOB_FEATURES = RECENCY | FREQUENCY | FINANCIAL | LIFECYCLE | BEHAVIOUR | CONVERSION
FEATURE_DEFINITIONS = _JOB_FEATURES | ENGAGEMENT | EXTRAS

# Model inputs, in order. `sent_quote_amount` is excluded because it is derivable from two other amounts.
FEATURE_GROUPS = {
    "recency": tuple(RECENCY),
    "frequency": tuple(FREQUENCY),
    "financial": tuple(name for name in FINANCIAL if name != "sent_quote_amount"),
    "lifecycle": tuple(LIFECYCLE),
    "behavioural": tuple(BEHAVIOUR),
    "be_engagement": (*CONVERSION, *LEAD_SOURCE_FLAGS),
    "fe_engagement": tuple(ENGAGEMENT),
}
MODEL_FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)
EXTENDED_FEATURES = (*MODEL_FEATURES, *EXTRAS)

# The only nullable features, with the sentinel value used when a feature is null for every job.
MISSING_MARKERS = {
    **{name: -1.0 for name in FEATURE_DEFINITIONS if name.startswith("days_since")},
    "staleness_bucket": 0.0,
}

# Binary features, always 0 or 1.
_FLAGS = {
    *(name for name in FEATURE_DEFINITIONS if name.startswith(("has_", "fe_has_"))),
    *BEHAVIOUR,
    *CONVERSION,
}


def model_input(name: str) -> str:
    """Return a SQL expression that converts an encoded feature to a non-null double for the model."""
    return f"coalesce(double({name}), {literal(MISSING_MARKERS.get(name, 0.0))})"


def select_features(state: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the job key and the named features. Columns with no feature definition pass through unchanged."""
    return state.selectExpr(
        *JOB_KEY,
        *to_select_exprs({name: FEATURE_DEFINITIONS.get(name, name) for name in names}),
    )


def store_features(features: DataFrame, scratch: Scratch) -> DataFrame:
    """Write the output of `select_features` using as few columns as possible, and read the same rows back.

    In Parquet a flag column takes nearly as long to process as any other, so flags are packed into one
    bitmask. The string key and the log transforms of stored amounts are recomputed on read.
    """
    names = features.columns
    flag_names = [name for name in names if name in _FLAGS]
    bitmask = " | ".join(
        [
            "0L",
            *(
                f"shiftleft(bigint({name}), {bit})"
                for bit, name in enumerate(flag_names)
            ),
        ]
    )
    derived = {
        "job_key": format_key("job_id"),
        **_log_exprs(*names),
        **{
            name: f"int(shiftright(_flags, {bit}) & 1)"
            for bit, name in enumerate(flag_names)
        },
    }
    stored = scratch.store(
        features.selectExpr(
            *(name for name in names if name not in derived), f"{bitmask} AS _flags"
        )
    )
    return stored.selectExpr(
        *to_select_exprs({name: derived.get(name, name) for name in names})
    )


def fit_medians(features: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each nullable feature, omitting those that are entirely null.

    `median` keeps one counter per distinct value. The values are whole days, so memory use is bounded
    by the date range rather than the number of jobs.
    """
    median_aggs = {name: f"median({name})" for name in names if name in MISSING_MARKERS}
    medians = (
        features.selectExpr(*to_select_exprs(median_aggs)).first().asDict()
        if median_aggs
        else {}
    )
    return {name: median for name, median in medians.items() if median is not None}


def fit_lead_sources(features: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Map each requested lead source flag to its source, ranked by frequency with ties broken by name."""
    if set(names).isdisjoint(LEAD_SOURCE_FLAGS):
        return {}
    counts = (
        features.groupBy("lead_source").count().orderBy(F.desc("count"), "lead_source")
    )
    top_sources = zip(LEAD_SOURCE_FLAGS, counts.take(len(LEAD_SOURCE_FLAGS)))
    return {name: row.lead_source for name, row in top_sources if name in names}


@dataclass(frozen=True)
class FeatureEncoder:
    """Feature names and their fitted parameters, used to encode other jobs consistently."""

    names: tuple[str, ...]
    medians: Mapping[str, float]
    lead_sources: Mapping[str, str]

    SCHEMA = {
        "position": "int",
        "feature": "string",
        "median": "double",
        "lead_source": "string",
    }

    @classmethod
    def fit(cls, features: DataFrame, names: Sequence[str]) -> FeatureEncoder:
        """Fit an encoder. `features` needs the `inputs(names)` columns and should be materialised."""
        fit_tasks = [
            partial(fit_fn, features, names)
            for fit_fn in (fit_medians, fit_lead_sources)
        ]
        return cls(tuple(names), *run_concurrently(features.sparkSession, fit_tasks))

    @staticmethod
    def inputs(names: Sequence[str]) -> list[str]:
        """Return the input columns needed to encode the named features."""
        input_columns = (
            "lead_source" if name in LEAD_SOURCE_FLAGS else name for name in names
        )
        return list(dict.fromkeys(input_columns))

    def without(self, excluded: Sequence[str]) -> FeatureEncoder:
        """Return a copy of the encoder without the given features."""
        return replace(
            self, names=tuple(name for name in self.names if name not in excluded)
        )

    def encode(self, features: DataFrame) -> DataFrame:
        """Impute nulls with the fitted medians, where available, and one-hot encode the lead source."""
        encoded_exprs = {name: f"`{name}`" for name in features.columns}
        for name in self.names:
            if name in MISSING_MARKERS:
                encoded_exprs[name] = (
                    f"coalesce(double({name}), {literal(self.medians.get(name))})"
                )
            elif name in LEAD_SOURCE_FLAGS:
                encoded_exprs[name] = flag(
                    f"lead_source = {literal(self.lead_sources.get(name))}"
                )
        return features.selectExpr(*to_select_exprs(encoded_exprs))

    def to_rows(self) -> list[tuple]:
        """Serialise the encoder as one row per feature, matching `SCHEMA`."""
        return [
            (position, name, self.medians.get(name), self.lead_sources.get(name))
            for position, name in enumerate(self.names, start=1)
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the output of `to_rows` as a DataFrame."""
        return constant_table(spark, self.to_rows(), self.SCHEMA)

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> FeatureEncoder:
        """Deserialise an encoder from rows in the `to_rows` format."""
        rows = sorted(rows, key=lambda row: row.position)
        medians = {row.feature: row.median for row in rows if row.median is not None}
        lead_sources = {
            row.feature: row.lead_source for row in rows if row.lead_source is not None
        }
        return cls(tuple(row.feature for row in rows), medians, lead_sources)
