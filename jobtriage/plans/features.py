"""Feature engineering stage and entry points for each feature group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtriage.functions.keys import JOB_KEY
from jobtriage.functions.sql import to_select_exprs, flag
from jobtriage.operators import features
from jobtriage.operators.correlation import (
    correlate_top_features,
    rank_by_target_correlation,
)
from jobtriage.operators.engagement import measure_engagement
from jobtriage.operators.features import (
    MODEL_FEATURES,
    FeatureEncoder,
    select_features,
    store_features,
)
from jobtriage.operators.joins import make_account_join
from jobtriage.operators.labels import attach_stored_labels
from jobtriage.plans.inputs import (
    validate_sources,
    load,
    load_current,
    load_state_with_engagement,
    load_labels,
    load_state,
)
from jobtriage.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from jobtriage.sources.catalog import Source
from jobtriage.sources.schemas import ESTIMATE, EVENTS, INVOICE, JOB, QUOTE
from jobtriage.sources.storage import Folder, Output, Scratch, materialize

FEATURES = "features"
FEATURE_LIST = "feature_list"

TOP_CORRELATED = 20
TOP_IN_MATRIX = 15


def load_features(
    spark: SparkSession,
    source: Source,
    as_of: date,
    policy: Policy,
    names: Sequence[str],
    scratch: Scratch | None = None,
) -> tuple[DataFrame, FeatureEncoder]:
    """Return each job's label and unencoded features, plus an encoder fitted on all jobs.

    With `scratch`, the features are written as Parquet so the median and split passes benefit from
    column pruning. Otherwise they are checkpointed, and retained for as long as a result references them.
    """
    state = load_state_with_engagement(spark, source, as_of, policy, names)
    labelled_jobs = attach_stored_labels(state, load_labels(spark, source))
    input_columns = FeatureEncoder.inputs(names)
    label_columns = [
        name
        for name in ("v1_category", "v1_money_at_risk", "target")
        if name in labelled_jobs.columns
    ]
    output_columns = [
        "job_key",
        "status",
        *input_columns,
        "sent_quote_amount",
        *label_columns,
    ]
    selected = select_features(labelled_jobs, output_columns)
    unencoded = store_features(selected, scratch) if scratch else materialize(selected)
    return unencoded, FeatureEncoder.fit(unencoded, names)


def encode_jobs(
    spark: SparkSession,
    source: Source,
    as_of: date,
    policy: Policy,
    encoder: FeatureEncoder,
) -> DataFrame:
    """Encode each job's features with a previously fitted encoder, in one pass and without labels."""
    state = load_state_with_engagement(spark, source, as_of, policy, encoder.names)
    return encoder.encode(select_features(state, FeatureEncoder.inputs(encoder.names)))


def _cast_features_to_double(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    cast_exprs = {name: f"double({name})" for name in (*names, "sent_quote_amount")}
    return matrix.selectExpr(
        "job_key",
        *JOB_KEY,
        "status",
        *to_select_exprs(cast_exprs),
        "v1_category",
        "target",
    )


def write_features(
    spark: SparkSession,
    source: Source,
    output: Output,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    names: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Write `features`, keeping monetary amounts exact, and the fitted encoding as `feature_list`."""
    sources = validate_sources(spark, source, labels=True)
    with Scratch(spark) as scratch:
        unencoded, encoder = load_features(
            spark, sources, as_of, policy, names, scratch
        )
        tables = {
            FEATURES: encoder.encode(unencoded),
            FEATURE_LIST: encoder.to_table(spark),
        }
        return output.write_all(tables)[FEATURES]


def write_correlations(output: Output) -> None:
    """Write `target_correlation` and `correlation_matrix` for the stored features."""
    matrix = output.read(FEATURES)
    names = FeatureEncoder.from_rows(output.read(FEATURE_LIST).collect()).names
    ranking = output.write("target_correlation", _rank_features(matrix, names))
    output.write(
        "correlation_matrix", correlate_top_features(matrix, ranking, TOP_IN_MATRIX)
    )


def _rank_features(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    is_top_expr = f"strength_rank <= {TOP_CORRELATED} AS in_top_{TOP_CORRELATED}"
    return rank_by_target_correlation(matrix, names).selectExpr("*", is_top_expr)


def build_feature_matrix(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
    names: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Write each job's 63 model features and label, and return them with the features cast to double."""
    return _cast_features_to_double(
        write_features(spark, source, Output(spark, output), as_of, policy, names),
        names,
    )


def build_extended_feature_matrix(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the extended feature matrix with 73 features.

    Adds the days since an invoice was last sent, the number of distinct child entity types, and the
    account's event count in each of eight action categories.
    """
    return build_feature_matrix(
        spark, source, output, as_of, policy, features.EXTENDED_FEATURES
    )


def feature_list(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return the ordered feature list, including the fitted medians and lead sources."""
    state = load_state(spark, source, as_of, policy)
    encoder_inputs = materialize(
        select_features(state, [*features.RECENCY, "lead_source"])
    )
    encoder = FeatureEncoder.fit(encoder_inputs, MODEL_FEATURES)
    return Output(spark, output).write(FEATURE_LIST, encoder.to_table(spark))


def recency_features(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each job's age, staleness bucket, and days since its last event, activity and sent quote."""
    return select_features(load_state(spark, source, as_of, policy), features.RECENCY)


def impute_recency_features(
    spark: SparkSession,
    source: Source,
    output: Folder = None,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Impute null recency features with the exact median, falling back to a sentinel value.

    The medians are written to `recency_medians` and can be restored with `FeatureEncoder.from_rows`.
    """
    recency = materialize(recency_features(spark, source, as_of, policy))
    encoder = FeatureEncoder.fit(recency, features.RECENCY)
    Output(spark, output).write("recency_medians", encoder.to_table(spark))
    null_count_expr = " + ".join(flag(f"{name} IS NULL") for name in features.RECENCY)
    encoded = encoder.encode(
        recency.selectExpr("*", f"{null_count_expr} AS filled_values")
    )
    imputed_exprs = {name: features.model_input(name) for name in features.RECENCY}
    return encoded.selectExpr(
        *JOB_KEY, *to_select_exprs(imputed_exprs), "filled_values"
    )


def entity_count_features(spark: SparkSession, source: Source) -> DataFrame:
    """Count the quotes, invoices, appointments and estimates per job."""
    return select_features(load_state(spark, source), features.FREQUENCY)


def financial_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each job's quote and invoice totals, payment flags, open amounts and their log transforms."""
    return select_features(
        load_state(spark, source, children=[QUOTE, INVOICE]), features.FINANCIAL
    )


def lifecycle_features(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each job's lifecycle progress from its child entities, regardless of its status."""
    return select_features(load_state(spark, source), features.LIFECYCLE)


def behaviour_features(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each job's flags for urgency keywords, status, upcoming appointments and process gaps."""
    return select_features(load_state(spark, source, as_of, policy), features.BEHAVIOUR)


def lead_source_features(spark: SparkSession, source: Source) -> DataFrame:
    """One-hot encode the five most frequent lead sources, alongside customer and conversion flags."""
    state = load_state(spark, source, children=[QUOTE, INVOICE, ESTIMATE])
    jobs = materialize(select_features(state, ["lead_source", *features.CONVERSION]))
    return FeatureEncoder.fit(jobs, features.LEAD_SOURCE_FLAGS).encode(jobs)


def job_engagement_features(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return front-end engagement features for each job's account, all 0 if the account has no events."""
    account_engagement = measure_engagement(load(spark, source, EVENTS), as_of)
    jobs = make_account_join(account_engagement, "left")(
        load_current(spark, source, JOB)
    )
    return select_features(jobs, features.ENGAGEMENT)


def target_correlation(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rank all features by their correlation with the urgency target and flag the top 20."""
    unencoded, encoder = load_features(spark, source, as_of, policy, MODEL_FEATURES)
    return _rank_features(encoder.encode(unencoded), MODEL_FEATURES)


def correlation_matrix(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the correlation matrix of the target and the 15 features most correlated with it."""
    unencoded, encoder = load_features(spark, source, as_of, policy, MODEL_FEATURES)
    matrix = encoder.encode(unencoded)
    return correlate_top_features(
        matrix, _rank_features(matrix, MODEL_FEATURES), TOP_IN_MATRIX
    )
