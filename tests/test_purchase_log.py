"""End-to-end test chaining jobs through their output tables, using purchases instead of listens."""

import pytest
from pyspark.sql.functions import col, concat, lit

from earshot.plans.popularity import evaluate_best_popularity, evaluate_popularity
from earshot.plans.preparation import prepare_splits, prepare_test
from earshot.plans.profiling import split_sizes
from tests.helpers import rows


def test_pipeline_produces_expected_metrics_on_purchase_log(spark, sample, tmp_path):
    orders_df, line_items_df = (
        spark.read.parquet(f"{sample}/{n}.parquet") for n in ("orders", "lineitem")
    )
    purchases_df = orders_df.join(
        line_items_df, orders_df.o_orderkey == line_items_df.l_orderkey
    ).select("o_custkey", concat(lit("p"), "l_partkey").alias("part"), "o_orderdate")
    is_train = col("o_orderdate") < "2000-04-01"
    purchases_df.filter(is_train).write.parquet(
        str(tmp_path / "interactions_train.parquet")
    )
    purchases_df.filter(~is_train).write.parquet(
        str(tmp_path / "interactions_test.parquet")
    )

    column_mapping = {"o_custkey": "user_id", "part": "recording_msid"}
    prepare_splits(spark, tmp_path, output=tmp_path, columns=column_mapping)
    prepare_test(spark, tmp_path, output=tmp_path, columns=column_mapping)
    assert dict(rows(split_sizes(spark, tmp_path))) == {
        "train": 18626,
        "val": 4443,
        "test": 12125,
    }

    val_metrics = evaluate_popularity(spark, tmp_path, beta=0).first()
    assert val_metrics == pytest.approx(
        (0, 712, 0.002624, 0.003315, 0.019313), abs=1e-6
    )
    test_metrics = evaluate_best_popularity(spark, tmp_path).first()
    assert test_metrics == pytest.approx(
        (10, 0.002780, 1295, 0.002562, 0.004726, 0.021328), abs=1e-6
    )
