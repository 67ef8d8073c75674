"""DDL schemas for the raw input, warehouse and result tables, keyed by table name."""

from pyspark.sql.types import StructType

INPUT_SCHEMAS = {
    "player_events": """
        event_seq bigint, player_id string, event_type string, game string, platform string,
        region string, player_type string, event_ts timestamp_ntz, session_duration_mins double,
        amount_usd double, is_churned boolean, received_at timestamp_ntz""",
    "event_files": "file_name string, uploaded_at timestamp_ntz, content string",
    "experiment_assignments": """
        assignment_id bigint, experiment string, player_id string, arm string,
        assigned_at timestamp_ntz""",
    "catalog_responses": """
        response_id bigint, slug string, fetched_at timestamp_ntz, http_status int, body string""",
    "store_responses": """
        response_id bigint, app_id bigint, requested_name string, fetched_at timestamp_ntz,
        http_status int, body string""",
    "game_catalog": """
        game_id bigint, slug string, name string, released string, rating double,
        ratings_count bigint, metacritic double, playtime_avg_hrs double, genres string,
        platforms string, esrb_rating string""",
    "store_stats": """
        app_id bigint, name string, owners_estimate string, players_2weeks bigint,
        players_forever bigint, average_2weeks_mins bigint, median_2weeks_mins bigint,
        average_forever_mins bigint, median_forever_mins bigint, positive_reviews bigint,
        negative_reviews bigint, price_usd double""",
}
# Manually maintained fallback tables share the primary schemas; missing columns are read as null.
INPUT_SCHEMAS["fallback_catalog"] = INPUT_SCHEMAS["game_catalog"]
INPUT_SCHEMAS["fallback_store_stats"] = INPUT_SCHEMAS["store_stats"]

WAREHOUSE_SCHEMAS = {
    "dim_games": """
        game_key bigint, game_name string, genre string, platform_tags string, esrb_rating string,
        catalog_rating double, metacritic_score bigint, avg_playtime_hrs bigint, price_usd double,
        positive_reviews bigint, negative_reviews bigint, players_2weeks bigint, released date,
        review_sentiment double, primary_genre string""",
    "dim_players": """
        player_key bigint, player_id string, total_sessions bigint, total_playtime_mins double,
        avg_session_mins double, first_seen timestamp_ntz, last_seen timestamp_ntz,
        favorite_game string, favorite_platform string, region string, player_type string,
        total_purchases bigint, total_spent_usd double, is_churned boolean,
        total_playtime_hrs double, days_active bigint""",
    "fact_sessions": """
        session_key bigint, player_key bigint, game_key bigint, event_ts timestamp_ntz, date date,
        hour int, day_of_week string, week int, month int, is_weekend boolean, platform string,
        region string, player_type string, duration_mins double""",
    "dim_date": """
        date date, year int, month int, month_name string, week int, day_of_week string,
        is_weekend boolean, quarter int""",
}

RESULT_SCHEMAS = {
    "eda_dau": "date date, dau bigint, sessions bigint, avg_duration_mins double, total_hrs double",
    "eda_game_engagement": """
        game_name string, primary_genre string, catalog_rating double, unique_players bigint,
        total_sessions bigint, avg_session_mins double, total_hrs_played double""",
    "eda_player_type_stats": """
        player_type string, players bigint, avg_session_mins double, total_sessions bigint,
        sessions_per_player double, share_pct int""",
    "eda_hourly_pattern": """
        hour int, sessions bigint, avg_duration_mins double, hour_label string, is_peak boolean""",
    "eda_regional": "region string, players bigint, sessions bigint, avg_session_mins double",
    "eda_weekend_vs_weekday": """
        is_weekend boolean, sessions bigint, avg_duration_mins double, unique_players bigint""",
    "ab_test_results": """
        metric string, control_mean double, treatment_mean double, lift_pct double,
        control_n bigint, treatment_n bigint, t_statistic double, p_value double,
        statistically_significant boolean, cohens_d double, effect_size_label string""",
    "ab_test_groups": "group string, mean double, std double, count bigint, median double",
    "churn_scores": """
        player_id string, player_type string, is_churned boolean, split string,
        churn_probability double, churn_risk string""",
    "churn_feature_importance": """
        feature string, coefficient double, abs_importance double, importance_rank int""",
    "churn_metrics": "roc_auc double, n_train bigint, n_test bigint",
    "segmentation_elbow": "k int, inertia double, players bigint",
    "segmentation_profiles": """
        cluster int, players bigint, total_sessions double, avg_session_mins double,
        total_playtime_hrs double, total_purchases double, total_spent_usd double,
        days_active double, is_churned double, segment_label string""",
    "segmentation_players": """
        player_id string, player_type string, cluster int, segment_label string,
        total_sessions bigint, total_spent_usd double, is_churned boolean""",
}

FIGURE_SCHEMAS = {
    "story_kpis": """
        n_players bigint, hardcore_pct int, n_sessions bigint, peak_dau bigint,
        avg_rolling_dau double, avg_session_unweighted double, peak_hour int, top_game string,
        top_game_players bigint, top_game_mins double, top_region string, top_region_mins double,
        churn_pct_unweighted double, at_risk_days double""",
    "chart_series": "series string, labels array<string>, points array<double>",
    "region_board": """
        board_rank int, region string, players bigint, avg_mins bigint, pct_of_max int""",
    "segment_board": """
        board_rank int, cluster int, segment_label string, sessions bigint, churn_pct int,
        pct_of_max int""",
    "churn_drivers": """
        importance_rank int, feature string, feature_label string, coefficient double,
        coefficient_text string, direction string, pct_of_max int""",
    "ab_test_card": RESULT_SCHEMAS["ab_test_results"],
}
HEADLINE_SCHEMAS = {"headline_figures": "figure string, value double, display string"}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).names
