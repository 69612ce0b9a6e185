"""Hierarchical language identification: predict the family, then the language within it.

Each stage is a one-vs-one classifier, with one linear SVM per pair of candidates. Within a family,
each SVM trains on only its two languages, so it learns the few features that distinguish closely
related ones. Spark samples and featurizes the training texts and fits the SVMs in parallel tasks.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    map_from_arrays,
    row_number,
    xxhash64,
)

from riskloom.llm.arrays import (
    from_binary_array,
    offsets_to_parent_indices,
    to_binary_array,
)
from riskloom.llm.batches import (
    CHUNK_BYTES,
    Columns,
    chunk_batches,
    map_arrow_partitions,
    broadcast_by_value,
    apply_struct_udf,
)
from riskloom.llm.documents import row_struct, with_struct_fields
from riskloom.llm.svm import fit_svm
from riskloom.operators.skew import estimate_task_count
from riskloom.workspace import ScratchDir

UNDETERMINED = "und"
# ISO 639-1 codes of related languages. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_BITS = 12
_N_FEATURES = 1 << _FEATURE_BITS
# One odd hash multiplier for each byte n-gram length from 1 to 4.
_NGRAM_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)
_LETTER_TRANSLATION_TABLE = bytes(
    code if code >= 128 or chr(code).isalpha() else ord(" ") for code in range(256)
).lower()
_LETTER_PATTERN = r"\p{L}"
# Maps the SVM's target margin of 1 to a probability of 98%.
_LOG_ODDS_PER_MARGIN = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, with one row of ``weights`` per pair in :func:`_one_vs_one_pairs`."""

    families: list[list[str]]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        if self.families and len(rows):
            sizes = [len(self.families), *map(len, self.families)]
            offsets = np.cumsum([size * (size - 1) // 2 for size in sizes])
            family_weights, *lang_weights = np.split(self.weights, offsets[:-1])
            features = extract_ngram_features(texts.take(rows))
            families, scores[rows] = _select_best_candidates(
                features @ family_weights.T, len(self.families)
            )
            for family in np.unique(families):
                members = self.families[family]
                in_family = families == family
                predicted, probs = _select_best_candidates(
                    features[in_family] @ lang_weights[family].T, len(members)
                )
                languages[rows[in_family]] = np.array(members, object)[predicted]
                scores[rows[in_family]] *= probs
        return {"lang_pred": languages, "score": scores}


def train_language_model(
    docs: DataFrame,
    texts_per_side: int = 2000,
    penalty: float = 1e-3,
    families: Mapping[str, Iterable[str]] = LANGUAGE_FAMILIES,
    max_languages: int = 100,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of labelled rows that contain at least one letter.

    Each side of a pair uses at most ``texts_per_side`` distinct, untruncated texts. They are sampled
    by hash, so duplicates and row order do not affect the result. With no usable rows, the model is
    empty. To bound the model size, more than ``max_languages`` distinct labels raises a
    ``ValueError``.
    """
    spark = docs.sparkSession
    labelled = docs.select(col("lang").cast("string"), col("text").cast("string"))
    labelled = labelled.filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(_LETTER_PATTERN)
    )
    labelled = labelled.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} different language labels."
        )
    family_groups = _group_by_family([lang for lang, _ in counts], families)
    quotas = [
        (pair_id, lang, side == 0, max(texts_per_side // len(languages), 1))
        for pair_id, pair in enumerate(_one_vs_one_pairs(family_groups))
        for side, languages in enumerate(pair)
        for lang in languages
    ]
    if not quotas:
        return LanguageModel(family_groups, np.empty((0, _N_FEATURES), np.float32))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("lang", "ascending"), ("rank", "ascending")])
        values, _ = from_binary_array(table["features"].combine_chunks(), np.float16)
        features = values.reshape(-1, _N_FEATURES).astype(np.float32)
        weights = fit_svm(features, table["is_first"].to_numpy(), penalty)
        return pa.table(
            {"contest": table["contest"][:1], "weights": [weights.tobytes()]}
        )

    weights = np.zeros((quotas[-1][0] + 1, _N_FEATURES), np.float32)
    columns = dict(zip(["contest", "lang", "is_first", "n_texts"], zip(*quotas)))
    quotas_df = broadcast(spark.createDataFrame(pa.table(columns)))
    with ScratchDir(spark, "language") as scratch:
        sample = scratch.store(
            _sample_training_features(labelled, dict(counts), texts_per_side)
        )
        train_df = sample.join(quotas_df, "lang").filter("rank <= n_texts")
        train_df = train_df.withColumn("contest", col("contest").cast("int"))
        by_pair = train_df.repartitionById(
            min(len(weights), estimate_task_count(spark)), "contest"
        )
        fitted = by_pair.groupBy("contest").applyInArrow(
            fit, "contest int, weights binary"
        )
        for pair_id, weight_bytes in fitted.collect():
            weights[pair_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(family_groups, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1] to every row, based only on its full text.

    Existing columns with those names are replaced. The score is the predicted family's lowest
    pairwise probability times that of the predicted language. Ties go to the label that sorts
    first. Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
    model is empty.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Iterable[str] = (),
) -> DataFrame:
    """Keep rows, unchanged, that score at least ``min_score`` in ``languages`` (default: any).

    An empty model cannot classify anything, so only texts with no letters are dropped.
    """
    if not model.families:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    allowed_langs = list(languages) or [
        lang for family in model.families for lang in family
    ]
    scored_df = docs.select(row_struct(), _predict_language(docs, model).alias("found"))
    is_match = col("found.lang_pred").isin(allowed_langs) & (
        col("found.score") >= min_score
    )
    return scored_df.filter(is_match).select("row.*")


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative frequencies of hashed byte 1- to 4-grams.

    Digits, ASCII punctuation and whitespace are normalized to spaces, and A-Z is lowercased.
    """
    values, offsets = from_binary_array(texts)
    padding = b" " * (len(_NGRAM_HASH_MULTIPLIERS) - 1)
    data = padding.join([b"", *np.split(values, offsets[1:-1]), b""]).translate(
        _LETTER_TRANSLATION_TABLE
    )
    offsets = offsets + len(padding) * np.arange(len(offsets))
    four_grams = np.ndarray(offsets[-1], "<u4", data, strides=1)
    counts = np.zeros(len(texts) * _N_FEATURES, np.int64)
    for start in range(0, len(four_grams), CHUNK_BYTES):
        chunk = four_grams[start : start + CHUNK_BYTES].copy()
        row_starts = (
            offsets_to_parent_indices(offsets.clip(start, start + len(chunk)))
            << _FEATURE_BITS
        )
        for feature_ids in _hash_ngrams(chunk):
            counts += np.bincount(row_starts + feature_ids, minlength=len(counts))
    frequencies = counts.reshape(-1, _N_FEATURES).astype(np.float32)
    frequencies[:, list(_hash_ngrams(np.frombuffer(b"    ", "<u4")))] = 0
    frequencies /= frequencies.sum(axis=1, keepdims=True).clip(min=1)
    return np.sqrt(frequencies, out=frequencies)


def _hash_ngrams(four_grams: np.ndarray) -> Iterator[np.ndarray]:
    for n_bytes, multiplier in enumerate(_NGRAM_HASH_MULTIPLIERS, 1):
        yield (four_grams & (1 << 8 * n_bytes) - 1) * np.uint32(
            multiplier
        ) >> 32 - _FEATURE_BITS


def _sample_training_features(
    labelled: DataFrame, counts: dict[str, int], n_texts: int
) -> DataFrame:
    """Return features and ``rank`` for each language's ``n_texts`` texts with the lowest ``draw``."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            features = extract_ngram_features(chunk["text"]).astype(np.float16)
            serialized = to_binary_array(
                features.ravel(), np.arange(len(chunk) + 1) * _N_FEATURES
            )
            yield {"lang": chunk["lang"], "rank": chunk["rank"], "features": serialized}

    # Pre-filter on draw, with some oversampling, to bound the number of texts shuffled.
    fractions = [(1.25 * n_texts + 32) / count for count in counts.values()]
    fraction = map_from_arrays(lit(list(counts)), lit(fractions))[col("lang")]
    sampled = labelled.filter(col("draw") <= fraction).dropDuplicates(["lang", "draw"])
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = sampled.withColumn("rank", rank).filter(col("rank") <= n_texts)
    return map_arrow_partitions(
        ranked, featurize, "lang string, rank int, features binary"
    )


def _group_by_family(
    languages: list[str], families: Mapping[str, Iterable[str]]
) -> list[list[str]]:
    """Group labels such as ``pt`` or ``pt-BR`` by family, in sorted order."""
    family_by_code = {code: name for name, codes in families.items() for code in codes}
    groups = defaultdict(list)
    for language in sorted(languages):
        code = language.replace("_", "-").partition("-")[0].lower()
        groups[family_by_code.get(code, code)].append(language)
    return list(groups.values())


def _one_vs_one_pairs(
    families: list[list[str]],
) -> Iterator[tuple[list[str], list[str]]]:
    """Yield the languages on each side of every pair: between families, then within each family."""
    yield from combinations(families, 2)
    for family in families:
        yield from combinations(([language] for language in family), 2)


def _select_best_candidates(
    margins: np.ndarray, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the candidate with the highest minimum margin and its probability."""
    min_margins = np.full((len(margins), n_candidates), np.inf)
    for pair_id, (first, second) in enumerate(combinations(range(n_candidates), 2)):
        min_margins[:, first] = np.minimum(min_margins[:, first], margins[:, pair_id])
        min_margins[:, second] = np.minimum(
            min_margins[:, second], -margins[:, pair_id]
        )
    return min_margins.argmax(axis=1), 1 / (
        1 + np.exp(-_LOG_ODDS_PER_MARGIN * min_margins.max(axis=1))
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = broadcast_by_value(docs.sparkSession, model)

    def predict(text: pa.Array) -> Columns:
        return broadcast_model.value.predict(text)

    schema = "lang_pred string, score double"
    return apply_struct_udf(docs, predict, schema, text=col("text").cast("string"))
