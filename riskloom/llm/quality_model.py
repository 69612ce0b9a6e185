"""Document quality scoring with gradient-boosted trees trained on document-level text statistics."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, min_by, xxhash64

from riskloom.llm.arrays import from_binary_array, to_binary_array
from riskloom.llm.batches import (
    Columns,
    chunk_batches,
    map_arrow_partitions,
    apply_struct_udf,
)
from riskloom.llm.boosted_trees import BoostingConfig, TreeEnsemble
from riskloom.llm.documents import select_keyed_texts, with_struct_fields
from riskloom.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics

DEFAULT_BOOSTING_CONFIG = BoostingConfig()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 50_000,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> TreeEnsemble:
    """Train a binary classifier on the ``label`` column of ``labels``, joined on ``doc_id``.

    At most ``max_rows`` labelled ids are sampled by hash. Only the sample is broadcast, and only
    its text statistics are collected to the driver for fitting. Null ids and labels other than 0
    and 1 are ignored, multiple labels for an id are averaged, and a single text is used if an id
    has several. With no training data, the model scores every text 0.5.
    """

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            values = compute_text_statistics(chunk["text"]).ravel()
            yield {
                **{name: chunk[name] for name in ("doc_id", "text_key", "label")},
                "statistics": to_binary_array(
                    values, np.arange(len(chunk) + 1) * len(STATISTIC_NAMES)
                ),
            }

    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label).cast("double").alias("label")
    )
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    # Pre-filter by hash, with headroom, so each task does not send max_rows rows to the final limit.
    fraction = (1.25 * max_rows + 32) / max(doc_labels.count(), 1)
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    doc_labels = (
        doc_labels.filter(sample_key <= fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )

    texts = select_keyed_texts(docs).join(broadcast(doc_labels), "doc_id")
    schema = "doc_id long, text_key long, label double, statistics binary"
    features = map_arrow_partitions(texts, extract_features, schema)
    first_statistics = min_by("statistics", "text_key").alias("statistics")
    sample = (
        features.groupBy("doc_id", "label")
        .agg(first_statistics)
        .toArrow()
        .sort_by("doc_id")
    )
    values, _ = from_binary_array(sample["statistics"].combine_chunks(), np.float32)
    return boosting.fit(
        values.reshape(-1, len(STATISTIC_NAMES)), sample["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1.

    The score depends only on the row's text. Null text is scored as an empty string.
    """

    def predict_scores(text: pa.Array) -> Columns:
        return {"score": model.predict(compute_text_statistics(text))}

    scores = apply_struct_udf(
        docs, predict_scores, "score double", text=col("text").cast("string")
    )
    return with_struct_fields(docs, scores)
