"""KPIs and chart data for the dashboard and the written summary. Nothing is rendered here.

Apart from ``compute_overview_kpis``, everything derives from report tables, whose size is bounded
by the number of dates, catalog games or categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    format_string,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    rint,
    struct,
    try_divide,
    when,
)

from playtally.functions.numeric import nan_to_null, null_to_zero, percent
from playtally.functions.text import capitalize, count_label, signed_label, title_label
from playtally.models.segments import AT_RISK
from playtally.operators.engagement import rolling_dau, trailing_dau
from playtally.operators.events import QUIT_GAME, SESSION_START, is_event
from playtally.operators.summaries import (
    arg_max,
    percent_of_max,
    place,
    combine_columns,
    union_by_name,
    top_k,
)


def compute_overview_kpis(events: DataFrame) -> DataFrame:
    """Compute row-weighted, unrounded overview KPIs in a single pass over the event log."""
    is_session = is_event(SESSION_START)
    date = when(is_session, col("event_ts").cast("date"))
    minutes = when(is_session, nan_to_null("session_duration_mins"))
    hardcore_minutes = when(col("player_type") == "hardcore", minutes)
    player_totals = events.groupBy("player_id").agg(
        count("*").alias("events"),
        count_if(is_session).alias("sessions"),
        count_if(is_event(QUIT_GAME)).alias("quits"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        count(minutes).alias("timed"),
        F.sum(minutes).alias("minutes"),
        count(hardcore_minutes).alias("hardcore_timed"),
        F.sum(hardcore_minutes).alias("hardcore_minutes"),
    )
    num_days = datediff(F.max("last_date"), F.min("first_date")) + 1
    is_active = expr("player_id IS NOT NULL AND sessions > 0")
    is_churned = is_active & (col("quits") > 0)
    hardcore_total = null_to_zero(F.sum("hardcore_minutes"))
    return player_totals.agg(
        null_to_zero(F.sum("events")).alias("total_events"),
        count("player_id").alias("total_players"),
        count_if(is_active).alias("active_players"),
        null_to_zero(F.sum("sessions")).alias("total_sessions"),
        (F.sum("sessions") / num_days).alias("sessions_per_day"),
        try_divide(F.sum("minutes"), F.sum("timed")).alias("avg_session_mins"),
        percent(count_if(is_churned), count_if(is_active)).alias("churn_rate_pct"),
        try_divide(hardcore_total, F.sum("hardcore_timed")).alias("hardcore_avg_mins"),
        percent(hardcore_total, F.sum("minutes")).alias("hardcore_playtime_pct"),
    )


def story_kpis(
    daily: DataFrame,
    games: DataFrame,
    player_types: DataFrame,
    hourly: DataFrame,
    regional: DataFrame,
    segment_profiles: DataFrame,
) -> DataFrame:
    """Compute the written summary's KPIs from the reports' rounded values.

    The ``unweighted`` columns are simple averages of daily or per-segment means. See
    ``compute_overview_kpis`` for their equivalents over all sessions and players.
    """
    return combine_columns(
        player_types.selectExpr(
            "sum(players) AS n_players",
            "zeroifnull(max(share_pct) FILTER (WHERE player_type = 'hardcore')) AS hardcore_pct",
        ),
        daily.withColumn("trailing_dau", trailing_dau()).selectExpr(
            "sum(sessions) AS n_sessions",
            "max(dau) AS peak_dau",
            "avg(trailing_dau) AS avg_rolling_dau",
            "avg(avg_duration_mins) AS avg_session_unweighted",
        ),
        arg_max(hourly, "sessions", "hour").selectExpr("hour AS peak_hour"),
        arg_max(games, "unique_players", "game_name").selectExpr(
            "game_name AS top_game",
            "unique_players AS top_game_players",
            "avg_session_mins AS top_game_mins",
        ),
        arg_max(regional, "avg_session_mins", "region").selectExpr(
            "region AS top_region", "avg_session_mins AS top_region_mins"
        ),
        segment_profiles.selectExpr(
            "avg(is_churned) * 100 AS churn_pct_unweighted",
            f"max(days_active) FILTER (WHERE segment_label = '{AT_RISK}') AS at_risk_days",
        ),
    )


def region_board(regional: DataFrame) -> DataFrame:
    """Rank regions by player count, with rounded mean minutes and size relative to the largest."""
    return regional.select(
        place("players", "region").alias("board_rank"),
        "region",
        "players",
        rint("avg_session_mins").try_cast("long").alias("avg_mins"),
        percent_of_max("players").alias("pct_of_max"),
    )


def segment_board(segment_profiles: DataFrame) -> DataFrame:
    """Rank segments by mean session count (truncated for display), with churn as a percentage."""
    return segment_profiles.select(
        place("total_sessions", "cluster").alias("board_rank"),
        "cluster",
        "segment_label",
        col("total_sessions").cast("long").alias("sessions"),
        rint(col("is_churned") * 100).cast("int").alias("churn_pct"),
        percent_of_max("total_sessions").alias("pct_of_max"),
    )


def churn_drivers(
    feature_importance: DataFrame, k: int = 6, digits: int = 2
) -> DataFrame:
    """Return the top ``k`` churn predictors, with display labels and direction of effect."""
    return top_k(feature_importance, "abs_importance", "feature", k).select(
        "importance_rank",
        "feature",
        title_label("feature").alias("feature_label"),
        "coefficient",
        signed_label("coefficient", digits).alias("coefficient_text"),
        when(col("coefficient") < 0, "reduces")
        .otherwise("increases")
        .alias("direction"),
        percent_of_max("abs_importance").alias("pct_of_max"),
    )


def headline_figures(
    daily: DataFrame,
    player_types: DataFrame,
    hourly: DataFrame,
    ab_test: DataFrame,
    model_metrics: DataFrame,
    feature_importance: DataFrame,
) -> DataFrame:
    """Return the metrics quoted in the report text, each with a formatted ``display`` string."""
    kpis = combine_columns(
        player_types.selectExpr("sum(players) AS n_players"),
        daily.selectExpr("sum(sessions) AS n_sessions"),
        ab_test.select("control_n", "treatment_n"),
        arg_max(hourly, "sessions", "hour").selectExpr("hour AS peak_hour"),
        model_metrics.select("roc_auc"),
    ).unpivot([], None, "figure", "value")
    display_text = (
        when(col("value").isNull(), None)
        .when(col("figure") == "roc_auc", format_string("%.3f", "value"))
        .when(col("figure") != "peak_hour", count_label("value"))
        .otherwise(expr("IF(value > 12, int(value - 12) || 'PM', int(value) || 'AM')"))
    )
    coefficient = regexp_replace("coefficient_text", r"^\+|00?$", "")
    predictor_text = format_string(
        "%s (%s churn, coef: %s)", "feature_label", "direction", coefficient
    )
    predictors = churn_drivers(feature_importance, k=4, digits=3).select(
        format_string("predictor_%d", "importance_rank").alias("figure"),
        col("coefficient").alias("value"),
        when(isnotnull("coefficient"), predictor_text).alias("display"),
    )
    return union_by_name(kpis.withColumn("display", display_text), predictors)


def chart_series(
    daily: DataFrame, games: DataFrame, player_types: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Return one row per chart series, with parallel arrays of ``labels`` and ``points``."""
    return union_by_name(
        _to_series(
            rolling_dau(daily), col("date"), "date_label", dau="dau", dau_7d="dau_7d"
        ),
        _to_series(hourly, col("hour"), "hour_label", hourly_sessions="sessions"),
        _to_series(
            games,
            place("unique_players", "game_name"),
            "game_name",
            game_players="unique_players",
            game_avg_mins="avg_session_mins",
        ),
        _to_series(
            player_types.withColumn("type_label", capitalize("player_type")),
            place("avg_session_mins", "player_type"),
            "type_label",
            type_players="players",
        ),
    )


def _to_series(
    report: DataFrame, sort_key: Column, label: str, **columns: str
) -> DataFrame:
    """Convert report columns to named series. Collecting structs preserves null values."""
    sorted_rows = array_sort(collect_list(struct("position", label, *columns.values())))
    series = [
        struct(
            lit(name).alias("series"),
            col("rows")[label].alias("labels"),
            col("rows")[column].cast("array<double>").alias("points"),
        )
        for name, column in columns.items()
    ]
    return (
        report.withColumn("position", sort_key)
        .agg(sorted_rows.alias("rows"))
        .select(inline(array(*series)))
    )
