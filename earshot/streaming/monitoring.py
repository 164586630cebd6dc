"""Streaming reports that are updated incrementally from the listening log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    flatten,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
)

from earshot.columns import LISTENED_AT, PAIR, RECOMMENDATIONS, RECOMMENDER, TRACK, USER
from earshot.defaults import K
from earshot.functions.dates import utc_date
from earshot.operators import metrics
from earshot.operators.counts import distinct_users, has_ids
from earshot.operators.lists import recommended_ids
from earshot.operators.metrics import HIT_RANKS, MEAN_METRIC_NAMES, TRUTH_SIZE
from earshot.operators.skew import join_stored
from earshot.operators.summaries import sum_for_groups
from earshot.session import run_concurrently
from earshot.sources.lists import read_submitted_lists
from earshot.sources.logs import check_size
from earshot.sources.scratch import materialize
from earshot.streaming.runner import (
    TriggerConfig,
    StreamJob,
    upsert_increments,
    is_new_in_batch,
    aggregate_play_counts,
    add_batch_time,
)

# Sum metrics as decimals so that retracting a user's previous value leaves no floating-point error.
_SUM_TYPE = "decimal(30,18)"


def stream_daily_shapes(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain exact counts per UTC day of distinct users, distinct tracks, listens and null-ID rows.

    The streaming state holds one row per day, per (day, user) and per (day, track). A user or
    track row increments that day's distinct count in the micro-batch where it first appears.
    """
    date_col = "listen_date"
    job = StreamJob(spark, "stream_daily_shapes", output, pace)
    counts_schema = "num_users bigint, num_tracks bigint, num_interactions bigint, null_id_rows bigint"
    report_table = job.table(
        "daily_shapes", f"{date_col} date, {counts_schema}", [date_col]
    )

    timestamped_listens = job.read(folder, check_size(size)).filter(
        isnotnull(LISTENED_AT)
    )
    listens = add_batch_time(timestamped_listens).withColumns(
        {date_col: utc_date(LISTENED_AT), "lacks_id": ~has_ids()}
    )
    grouped_counts = listens.groupingSets(
        [[date_col], [date_col, USER], [date_col, TRACK]], date_col, *PAIR
    ).agg(
        count("*").alias("listens"),
        count_if("lacks_id").alias("lacking"),
        is_new_in_batch(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # max() selects the daily totals, since the day-level grouping set has the largest counts.
        daily_counts = batch_df.groupBy(date_col).agg(
            count_if(col("is_new") & isnotnull(USER)).alias("num_users"),
            count_if(col("is_new") & isnotnull(TRACK)).alias("num_tracks"),
            F.max("listens").alias("num_interactions"),
            F.max("lacking").alias("null_id_rows"),
        )
        upsert_increments(
            report_table, daily_counts, batch_id, "num_users", "num_tracks"
        )

    job.run(grouped_counts, process_batch)
    return report_table.read()


def stream_list_metrics(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    k: int = K,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally evaluate the submitted recommendation lists against the streaming test log.

    The first listen of a (user, track) pair adds one track to the user's ground truth and may add
    a hit to their lists. Only the affected users' lists are read and rescored, and the metric
    deltas are applied to running sums.
    """
    job = StreamJob(spark, "stream_list_metrics", output, pace)
    keys = [USER, RECOMMENDER]
    key_schema = f"{USER} bigint, {RECOMMENDER} string"
    lists_table = job.table(
        "lists", f"{key_schema}, {RECOMMENDATIONS} array<struct<{TRACK}: string>>", keys
    )
    matches_table = job.table(
        "matches", f"{key_schema}, {TRUTH_SIZE} bigint, {HIT_RANKS} array<int>", keys
    )
    base_schema = f"{RECOMMENDER} string, n_users bigint"
    sums_table = job.table(
        "metric_sums",
        ", ".join(
            [base_schema, *(f"{name} {_SUM_TYPE}" for name in MEAN_METRIC_NAMES)]
        ),
    )
    report_table = job.table(
        "list_metrics",
        ", ".join([base_schema, *(f"{m} double" for m in MEAN_METRIC_NAMES.values())]),
    )
    track_structs = transform(
        recommended_ids(k), lambda track: struct(track.alias(TRACK))
    )
    submitted_lists = read_submitted_lists(spark, folder)
    job.fill_once(
        lists_table, submitted_lists.select(*keys, track_structs.alias(RECOMMENDATIONS))
    )

    def read_previous_sums(batch_id: int) -> DataFrame:
        stored_sums = sums_table.read(before=batch_id)
        return (
            stored_sums
            if batch_id
            else _sum_metrics(submitted_lists.select(RECOMMENDER), stored_sums)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_pairs = batch_df.filter("is_new").select(*PAIR)
        affected_users = materialize(distinct_users(new_pairs))
        affected_lists = lists_table.read(near=affected_users).join(
            affected_users, USER, "left_semi"
        )
        match_deltas = materialize(
            metrics.match_lists(affected_lists, new_pairs, k, [RECOMMENDER])
        )
        stored_matches = matches_table.read(before=batch_id, near=affected_users)
        previous_matches = materialize(
            join_stored(match_deltas.select(*keys), stored_matches, keys).dropna()
        )
        agg_exprs = F.sum(TRUTH_SIZE), sort_array(flatten(collect_list(HIT_RANKS)))
        updated_matches = (
            previous_matches.unionByName(match_deltas).groupBy(*keys).agg(*agg_exprs)
        )
        updated_matches = materialize(
            updated_matches.toDF(*keys, TRUTH_SIZE, HIT_RANKS)
        )

        previous_sums = read_previous_sums(batch_id)
        terms = previous_sums.union(_signed_user_metrics(updated_matches, 1, k)).union(
            _signed_user_metrics(previous_matches, -1, k)
        )
        write_sums = partial(
            sums_table.replace,
            _sum_metrics(previous_sums.select(RECOMMENDER), terms),
            batch_id,
        )
        run_concurrently(
            spark,
            [partial(matches_table.upsert, updated_matches, batch_id), write_sums],
        )
        report_table.replace(_compute_mean_metrics(sums_table.read()), batch_id)

    job.run(
        aggregate_play_counts(
            add_batch_time(job.read(folder, "test")), is_new_in_batch()
        ),
        process_batch,
    )
    return (
        report_table.read()
        if report_table.commits
        else _compute_mean_metrics(read_previous_sums(0))
    )


def _signed_user_metrics(matches: DataFrame, sign: int, k: int) -> DataFrame:
    signed_cols = (
        (sign * col(name)).cast(_SUM_TYPE).alias(name) for name in MEAN_METRIC_NAMES
    )
    return metrics.user_metrics(matches, k).select(RECOMMENDER, lit(sign), *signed_cols)


def _sum_metrics(recommenders: DataFrame, terms: DataFrame) -> DataFrame:
    totals = sum_for_groups(recommenders, terms, "n_users", *MEAN_METRIC_NAMES)
    return totals.withColumns(
        {name: col(name).cast(_SUM_TYPE) for name in MEAN_METRIC_NAMES}
    )


def _compute_mean_metrics(sums: DataFrame) -> DataFrame:
    mean_cols = (
        try_divide(col(m).cast("double"), "n_users").alias(MEAN_METRIC_NAMES[m])
        for m in MEAN_METRIC_NAMES
    )
    return sums.select(RECOMMENDER, "n_users", *mean_cols)
