"""A document quality classifier trained on a small labelled sample.

The model is a factorisation machine, so it can learn feature interactions, such as many symbols in
a short text, without a separate weight for every feature pair.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, struct, xxhash64

from shelfwise.llm.arrays import to_list_array, flatten_lists
from shelfwise.llm.blocks import BLOCK_BYTES, balanced_ranges, map_blocks, text_or_empty
from shelfwise.llm.factorisation import FactorisationMachine, SparseRows
from shelfwise.llm.lookups import join_lookup
from shelfwise.llm.quality_features import NUM_SLOTS, extract_features, metadata_slots
from shelfwise.llm.staging import Workspace
from shelfwise.sources.shipping import ship_library

THRESHOLD = 0.5

_MAX_SHARDS = 16
_EXAMPLES_PER_SHARD = 4096
_STEPS_PER_EPOCH = 80


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier and the ``metadata`` columns it uses as features alongside the text."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if >= ``THRESHOLD``).

        Null texts are scored as empty, long texts are not truncated, and null metadata is treated
        as a distinct value. Ids do not affect the score and may be null or duplicated. Other columns
        are ignored, empty input returns no rows, and no shuffle is required.
        """
        scores = documents.select(col("doc_id").cast("long"), self._score(documents))
        return scores.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

    def keep_accepted(self, documents: DataFrame) -> DataFrame:
        """Return the rows that score at least ``THRESHOLD``, preserving all columns."""
        return documents.filter(self._score(documents) >= THRESHOLD)

    def _score(self, documents: DataFrame) -> Column:
        @arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for start, end in balanced_ranges(
                pc.binary_length(texts).to_numpy(), BLOCK_BYTES
            ):
                features = extract_features(texts[start:end], metadata[start:end])
                scores[start:end] = self.machine.probabilities(features)
            return pa.array(scores)

        ship_library(documents.sparkSession)
        return predict_quality(
            text_or_empty(), metadata_slots(documents, self.metadata)
        ).alias("score")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 32_768,
    rank: int = 8,
    epochs: int = 4,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on text and ``metadata`` to predict ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Up to ``max_examples`` labelled documents are sampled by a seeded hash of their ids and split
    into shards. In each epoch, every shard trains a copy of the model in a separate task, and the
    parameters are then averaged. The result does not depend on the cluster layout.

    Labels with a null id, a null quality or no matching document are ignored. Multiple labels for
    an id are averaged, and documents are deduplicated by id. With no training examples, the model
    scores every document 0.5 and therefore accepts them all.
    """
    with Workspace(documents.sparkSession) as workspace:
        examples = workspace.store(
            _sample_training_examples(
                workspace, documents, labels, metadata, max_examples, seed
            )
        )
        shard_count = min(
            math.ceil(examples.count() / _EXAMPLES_PER_SHARD), _MAX_SHARDS
        )
        model = FactorisationMachine.untrained(NUM_SLOTS, rank, seed)
        if not shard_count:
            return QualityModel(
                FactorisationMachine(0 * model.parameters), tuple(metadata)
            )
        for epoch in range(epochs):
            model = _train_averaged_epoch(examples, shard_count, model, seed + epoch)
    return QualityModel(model, tuple(metadata))


def _sample_training_examples(
    workspace: Workspace,
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    max_examples: int,
    seed: int,
) -> DataFrame:
    def featurise_batch(batch: pa.RecordBatch) -> dict:
        features = extract_features(batch["text"], batch["metadata"])
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "slots": to_list_array(features.slots, features.offsets),
            "values": to_list_array(features.values, features.offsets),
        }

    doc_id = col("doc_id").cast("long").alias("doc_id")
    valid_labels = labels.select(doc_id, "quality").dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    matched_labels = mean_labels.join(
        documents.select(doc_id).distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id", lit(seed)), "doc_id"
    ).limit(max_examples)
    slots = metadata_slots(documents, metadata).alias("metadata")
    inputs = documents.select(doc_id, text_or_empty().alias("text"), slots)
    labelled = join_lookup(inputs, workspace.store(sampled_labels), ["doc_id"], "inner")
    schema = "doc_id long, label double, slots array<int>, values array<float>"
    by_id = map_blocks(labelled, featurise_batch, schema).groupBy("doc_id", "label")
    deduplicated = by_id.agg(F.min(struct("slots", "values")).alias("row"))
    return deduplicated.select("doc_id", "label", "row.*")


def _train_averaged_epoch(
    examples: DataFrame, shard_count: int, model: FactorisationMachine, seed: int
) -> FactorisationMachine:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        slots, offsets = flatten_lists(shard["slots"].combine_chunks())
        features = SparseRows(
            slots, flatten_lists(shard["values"].combine_chunks())[0], offsets
        )
        steps = _STEPS_PER_EPOCH * max(round(len(shard) / _EXAMPLES_PER_SHARD), 1)
        trained = model.trained(features, shard["label"].to_numpy(), steps, seed)
        return pa.table(
            {"shard": shard["shard"][:1], "parameters": [trained.parameters.tobytes()]}
        )

    shard_id = pmod(xxhash64(lit(seed), "doc_id"), shard_count).cast("int")
    shards = examples.withColumn("shard", shard_id).repartitionById(
        shard_count, "shard"
    )
    shard_results = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, "shard int, parameters binary")
        .collect()
    )
    mean_params = np.mean(
        [np.frombuffer(row.parameters, np.float32) for row in sorted(shard_results)],
        axis=0,
    )
    return FactorisationMachine(mean_params.reshape(model.parameters.shape))
