"""Detect documents that leak benchmark items, either verbatim or paraphrased.

Candidates are retrieved by cosine similarity between document and benchmark passages in a latent
semantic space, which tolerates substituted, missing and reordered words. The few candidates are
then verified at word level, by longest common subsequence (LCS) and by checking for the answer.
"""

from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
)

from shelfwise.llm.blocks import (
    Batches,
    select_id_and_text,
    iter_blocks,
    map_batches,
    text_or_empty,
)
from shelfwise.llm.latent import LatentIndex, build_index
from shelfwise.llm.lookups import ROW_KEY, join_lookup, join_to_documents, row_key
from shelfwise.llm.paraphrases import BenchmarkItem, LeakRules
from shelfwise.llm.passages import STRIDE_WORDS, EncodedTexts, build_vocabulary
from shelfwise.llm.staging import Workspace, materialise
from shelfwise.operators.ordering import with_running_totals

DEFAULT_RULES = LeakRules()

_LAST_SENTENCE_PATTERN = r"(?s)^.*[.?!:]\s+(\S.*)"
_LEAK_SCHEMA = "item_id long, kind string, lcs_share double, cosine double"
_FINDINGS_SCHEMA = f"id_key long, text_key long, {_LEAK_SCHEMA}"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = DEFAULT_RULES,
    rank: int = 128,
    min_cosine: float = 0.3,
    benchmark_block_bytes: int = 2**20,
    seed: int = 0,
) -> DataFrame:
    """Return the ``ROW_KEY`` and ``leaks`` (one per item) of each contaminated document.

    A leak has an ``item_id``, a ``kind`` determined by ``rules``, an ``lcs_share`` (the fraction of
    the item's words that appear in order) and the ``cosine`` similarity of the candidate match.
    Matching ignores case and punctuation.

    The benchmark has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's
    last sentence. It is processed in blocks of about ``benchmark_block_bytes`` to bound the data
    sent to executors. Each block takes three scans of the documents, and document text is never
    shuffled.

    Texts and items that are null or have no words match nothing, so an empty table or benchmark
    returns no rows. Null ids are treated like any other id, and duplicate rows count once. If an
    item matches more than once, the match with the highest ``lcs_share`` is reported. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents).select("text", *row_key())
    with Workspace(spark) as workspace:
        findings = [
            spark.range(0).select(
                inline(lit(None).cast(f"array<struct<{_FINDINGS_SCHEMA}>>"))
            )
        ]
        for items in _iter_benchmark_blocks(
            workspace, benchmark, benchmark_block_bytes
        ):
            block = _BenchmarkBlock(items, rules)
            if len(block.texts.terms):
                index = build_index(texts, block.texts, block.vocabulary, rank, seed)
                findings.append(workspace.store(block.search(texts, index, min_cosine)))
        by_item = reduce(DataFrame.unionByName, findings).groupBy(*ROW_KEY, "item_id")
        best_matches = by_item.agg(
            F.max(struct("lcs_share", "cosine", "kind")).alias("best")
        )
        leak = struct("item_id", "best.kind", "best.lcs_share", "best.cosine")
        return materialise(
            best_matches.groupBy(*ROW_KEY).agg(
                sort_array(collect_list(leak)).alias("leaks")
            )
        )


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and any ``leaks`` for each input row."""
    joined = join_lookup(
        documents.select(col("doc_id").cast("long"), *row_key()), leaks, ROW_KEY
    )
    return joined.select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Filter out documents that have a leak, preserving all columns."""
    return join_to_documents(documents, leaks.select(*ROW_KEY), "left_anti").select(
        "document.*"
    )


def _iter_benchmark_blocks(
    workspace: Workspace, benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    answer_columns = (
        [col("answer").cast("string")] if "answer" in benchmark.columns else []
    )
    answer = coalesce(
        *answer_columns, regexp_extract(text_or_empty(), _LAST_SENTENCE_PATTERN, 1)
    )
    columns = [
        col("item_id").cast("long"),
        text_or_empty().alias("text"),
        answer.alias("answer"),
    ]
    items = benchmark.select(*columns).distinct()
    item_bytes = octet_length("text") + octet_length("answer") + 8
    with_totals = with_running_totals(items, [], items.columns, size=item_bytes)
    block_column = floor(col("size_before") / block_bytes).alias("block")
    staged_items = workspace.store(with_totals.select(*items.columns, block_column))
    for (block_id,) in sorted(staged_items.select("block").distinct().collect()):
        block_items = staged_items.filter(col("block") == block_id).toArrow()
        yield block_items.sort_by([(name, "ascending") for name in items.columns])


class _BenchmarkBlock:
    """A size-bounded block of benchmark items, encoded as term ids in its own vocabulary."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        texts = items["text"].combine_chunks()
        answers = items["answer"].combine_chunks()
        self.vocabulary = build_vocabulary(pa.concat_arrays([texts, answers]))
        self.texts = EncodedTexts.of(texts, self.vocabulary)
        self._answers = EncodedTexts.of(answers, self.vocabulary)
        self._item_ids = items["item_id"].combine_chunks()
        self._rules = rules

    def search(
        self, documents: DataFrame, index: LatentIndex, min_cosine: float
    ) -> DataFrame:
        """Return one row for each document span that leaks an item in this block."""

        def search_batches(batches: Batches) -> Batches:
            @cache
            def get_item(item_idx: int) -> BenchmarkItem:
                terms = self.texts[item_idx].tolist()
                answer = self._answers[item_idx].tolist()
                return BenchmarkItem(
                    tuple(terms), tuple(answer), index.idf, self._rules
                )

            for block in iter_blocks(batches):
                texts = EncodedTexts.of(block["text"], self.vocabulary)
                sorted_hits = sorted(index.search(texts, min_cosine))
                max_cosines = {
                    (text_idx, item_idx, offset): cosine
                    for text_idx, item_idx, offset, cosine in sorted_hits
                }
                leaks = []
                for (text_idx, item_idx, offset), cosine in max_cosines.items():
                    item = get_item(item_idx)
                    padding = 2 * STRIDE_WORDS + len(item.terms) // 4
                    span = texts[text_idx][
                        max(offset - padding, 0) : offset + len(item.terms) + padding
                    ]
                    if match := item.judge(tuple(span.tolist())):
                        leaks.append((text_idx, item_idx, *match, min(cosine, 1.0)))
                if leaks:
                    text_indices, item_indices, *match_columns = map(
                        pa.array, zip(*leaks)
                    )
                    keys = [block[name].take(text_indices) for name in ROW_KEY]
                    names = [*ROW_KEY, "item_id", "kind", "lcs_share", "cosine"]
                    yield pa.record_batch(
                        [*keys, self._item_ids.take(item_indices), *match_columns],
                        names,
                    )

        return map_batches(documents, search_batches, _FINDINGS_SCHEMA)
