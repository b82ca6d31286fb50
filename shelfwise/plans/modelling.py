"""Jobs that train, evaluate, save and apply the best-seller random forest model."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.functions import products as rules
from shelfwise.ml.features import FEATURES, labelled_examples, with_features
from shelfwise.ml.metrics import evaluate
from shelfwise.ml.scoring import feature_importances, sample_predictions, score
from shelfwise.ml.splits import is_test, is_train, split_sizes, with_split
from shelfwise.ml.training import TrainingSet
from shelfwise.plans.publishing import log_rows, write_tables
from shelfwise.sources.outputs import Output
from shelfwise.sources.scratch import staged
from shelfwise.sources.tables import register_table

log = logging.getLogger(__name__)


def assess_forest(
    products: DataFrame, output_path: str, key: str = "asin"
) -> dict[str, DataFrame]:
    """Train and evaluate the random forest on an 80/20 train/test split of the labelled rows.

    Publishes and returns ``metrics``, ``importances`` and ten ``sample_predictions``. Rows are
    split by ``key``, so rows with the same key are assigned to the same split.
    """
    spark = products.sparkSession
    split_df = with_split(
        labelled_examples(products).select(key, *FEATURES, "label"), key
    )
    output = Output(spark, output_path)
    with staged(
        split_df, partition_by=["data_split"]
    ) as examples, output.publish() as draft:
        sizes = split_sizes(examples).first().asDict()
        train_df = examples.filter(is_train())
        test_df = examples.filter(is_test())
        model = TrainingSet.prepare(
            train_df, key=key, size=sizes["train_rows"]
        ).fit_forest()
        size_columns = [
            lit(size).cast("long").alias(name) for name, size in sizes.items()
        ]
        results = {
            "metrics": evaluate(score(model, test_df)).select(*size_columns, "*"),
            "importances": feature_importances(spark, model),
            "sample_predictions": sample_predictions(model, test_df, key),
        }
        published = write_tables(draft, results)
    for name, df in published.items():
        log_rows(log, name, df)
    return published


def train_and_publish_random_forest(products: DataFrame, output_path: str) -> None:
    """Train on all labelled products and save the pipeline, including imputation and scaling."""
    model = TrainingSet.prepare(labelled_examples(products)).fit_forest()
    with Output(products.sparkSession, output_path).publish() as draft:
        model.save(draft.path("model"))


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model published at ``path``."""
    return PipelineModel.load(Output(spark, path).current().path("model"))


def score_unlabelled(
    products: DataFrame, model: PipelineModel, output_path: str, table_name: str
) -> DataFrame:
    """Score products with no best-seller label and save the predictions as ``table_name``."""
    spark = products.sparkSession
    unlabelled = with_features(products.filter(~rules.is_labelled()))
    scores = score(model, unlabelled).select("asin", "probability", "prediction")
    with Output(spark, output_path).publish() as draft:
        scores.write.parquet(draft.path("scores"))
    return register_table(spark, table_name, draft.path("scores"), scores.schema)
