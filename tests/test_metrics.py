"""Test train/test splitting and check classification metrics against a brute-force reference."""

import math
import random
from collections import Counter

import pytest
from shelfwise.queries.features import train_test_split
from tests.helpers import add_parquet_files, assert_same_rows, collect_tuples
from tests.learnable import (
    accuracy_and_f1,
    auc,
    filter_labelled,
    generate_learnable_products,
)

SCORES_SCHEMA = "model string, label int, probability double"


def brute_force_metrics(labels, scores):
    counts = Counter((label, score > 0.5) for label, score in zip(labels, scores))
    confusion_counts = (
        counts[1, True],
        counts[0, True],
        counts[0, False],
        counts[1, False],
    )
    return (*confusion_counts, auc(labels, scores), *accuracy_and_f1(*confusion_counts))


def test_split_holds_out_20_percent_per_label_regardless_of_file_layout(
    spark, tmp_path, caplog
):
    products = generate_learnable_products()
    single_file_dir = add_parquet_files(tmp_path / "one", "products", products)
    multi_file_dir = add_parquet_files(
        tmp_path / "many", "products", products[::-1], files=5
    )
    with caplog.at_level("INFO", "shelfwise"):
        split_rows = train_test_split(spark, single_file_dir).collect()

    assert_same_rows(train_test_split(spark, multi_file_dir).collect(), split_rows)
    expected = [
        (product["asin"], product["is_best_seller"])
        for product in filter_labelled(products)
    ]
    assert_same_rows([row[:2] for row in split_rows], expected)
    for labels in ([0], [1], [0, 1]):
        splits = [row.data_split for row in split_rows if row.is_best_seller in labels]
        assert abs(splits.count("test") - len(splits) / 5) <= 2 * math.sqrt(len(splits))
    assert (
        f"{splits.count('train')} training rows and {splits.count('test')} test"
        in caplog.text
    )
