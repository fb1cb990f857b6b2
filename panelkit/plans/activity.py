"""Jobs that apply the churn methods to event and order data instead of monthly snapshots."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import finite_or_null_sql, quoted, with_expressions
from panelkit.functions.draws import DEFAULT_SEED
from panelkit.functions.periods import PanelSpec
from panelkit.learning.categories import MixedTypeModel
from panelkit.learning.learners import RandomForest
from panelkit.operators.drift import compute_monthly_feature_auc
from panelkit.operators.events import to_event_date, build_event_panel
from panelkit.operators.history import LAG_ORDERS, TREND_ROWS, with_history
from panelkit.operators.joins import look_up
from panelkit.operators.labels import class_counts, select_mature_rows, with_class
from panelkit.operators.quality import fill_typical, null_and_zero_counts
from panelkit.runtime import materialize
from panelkit.schema import CLASS
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace

USER_DAY_SPEC = PanelSpec("user_id", "day", "day")
_EVENT_MEASURES = MappingProxyType(
    {
        "n_events": "count(*)",
        "purchase_value": f"sum({finite_or_null_sql('value')}) FILTER (WHERE event_type = 'purchase')",
    }
)
_ORDER_FEATURES = (
    "o_orderpriority",
    "o_orderstatus",
    "c_mktsegment",
    "o_totalprice",
    "c_acctbal",
)


def daily_churn_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    spec: PanelSpec = USER_DAY_SPEC,
    time: str = "ts",
    measures: Mapping[str, str] = _EVENT_MEASURES,
) -> DataFrame:
    """Build and save a user-day panel from the event log, with churn labels and lag, delta and trend features.

    ``spec`` may set another entity, or a weekly or monthly period. Class counts per period are written with the panel.
    """
    workspace = Workspace.open(spark, "daily_churn_panel", output_dir)
    activity_df = workspace.save(
        "activity",
        build_event_panel(read_table(spark, data_dir, "events"), spec, time, measures),
    )
    history_df = with_history(with_class(activity_df, spec=spec), list(measures), spec)
    feature_cols = list(map(quoted, measures))
    for name, dtype in activity_df.dtypes[2:]:
        history_cols = [
            f"{name}_{feature_type}{order}"
            for feature_type in ("lag", "delta")
            for order in LAG_ORDERS
        ]
        feature_cols += [
            *(F.col(quoted(col_name)).cast(dtype) for col_name in history_cols),
            quoted(f"{name}_tend{TREND_ROWS}"),
        ]
    panel_df = workspace.save(
        "panel", history_df.select(*spec.keys, CLASS, *feature_cols)
    )
    workspace.export(
        "class_counts.tsv", class_counts(panel_df, spec).orderBy(spec.keys[1])
    )
    return panel_df


def daily_activity_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: PanelSpec = USER_DAY_SPEC,
    time: str = "ts",
    measures: Mapping[str, str] = _EVENT_MEASURES,
) -> DataFrame:
    """Report daily null counts, zero counts and univariate churn AUC for each measure of the event log.

    ``auc`` is computed for the target class over the day's users with a non-null value, and ``auc_shift`` is its
    change since the first day. Both are null when only one class has values, and on the last two days, whose labels
    are not yet known.
    """
    activity_df = materialize(
        build_event_panel(read_table(spark, data_dir, "events"), spec, time, measures)
    )
    measure_cols = list(measures)
    first_period = activity_df.agg(F.min(spec.keys[1])).first()[0]
    auc_df = compute_monthly_feature_auc(
        select_mature_rows(activity_df, spec), measure_cols, first_period, spec
    ).drop("positives", "negatives")
    return null_and_zero_counts(activity_df, measure_cols, spec).join(
        auc_df, [spec.period, "feature"], "left"
    )


def _with_lapse_label(orders_df: DataFrame, days: int) -> DataFrame:
    """Add ``lapsed``: 1 if the customer has no later order date within ``days``, or null if it is too soon to tell.

    The window runs over distinct order dates rather than orders, so the date range bounds each customer's partition.
    """
    customer_day = F.struct(
        "o_custkey", F.unix_date(to_event_date(orders_df, "o_orderdate")).alias("day")
    )
    orders_df = orders_df.withColumn("_visit", customer_day)
    day = F.col("_visit.day")
    max_day = orders_df.agg(F.max(day)).first()[0] or 0
    has_reordered = (
        F.lead(day).over(Window.partitionBy("_visit.o_custkey").orderBy(day)) - day
        <= days
    )
    lapsed = F.when(
        day <= max_day - days, (~has_reordered.eqNullSafe(True)).cast("int")
    )
    labels_df = orders_df.select("_visit").distinct().withColumn("lapsed", lapsed)
    return look_up(orders_df, labels_df, "_visit", "o_orderkey").drop("_visit")


def order_lapse_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    features: Sequence[str] = _ORDER_FEATURES,
    days: int = 365,
    forest: RandomForest = RandomForest(trees=300, max_depth=10, min_split=50),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score each order with the probability that its customer does not order again within ``days``.

    ``features`` are categorical or numeric columns of ``orders`` or ``customer``. The forest is trained on orders old
    enough to have a label. Missing values are imputed with the median or mode, separately for labelled and recent
    orders to avoid leakage. ``unseen`` counts a row's categories that do not occur in the training data.
    """
    workspace = Workspace.open(spark, "order_lapse_scores", output_dir)
    orders_df = read_table(spark, data_dir, "orders").dropna(
        subset=["o_custkey", "o_orderdate"]
    )
    customers_df = read_table(spark, data_dir, "customer").withColumnRenamed(
        "c_custkey", "o_custkey"
    )
    features_df = look_up(
        _with_lapse_label(orders_df, days), customers_df, "o_custkey", "o_orderkey"
    )
    features_df = features_df.select("o_orderkey", "lapsed", *map(quoted, features))
    finite_exprs = {
        name: finite_or_null_sql(name)
        for name, dtype in features_df.dtypes
        if dtype in ("float", "double")
    }
    features_df = workspace.save(
        "orders",
        with_expressions(features_df, finite_exprs | {"_trains": "lapsed IS NOT NULL"}),
    )
    imputed_df = workspace.save(
        "filled", fill_typical(features_df, features, by=["_trains"])
    )

    train_df = imputed_df.where("_trains")
    MixedTypeModel.fit(
        forest, train_df, features, F.col("lapsed"), ["o_orderkey"], seed
    ).save(workspace.child("model"))
    scores_df = MixedTypeModel.load(workspace.child("model")).scores(
        imputed_df.drop("_trains")
    )
    return scores_df.withColumn(
        "prob", F.when(F.lit(not train_df.isEmpty()), F.col("prob"))
    )
