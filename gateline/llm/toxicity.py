"""A toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and bigrams" (2012). Spark counts the n-grams of every
labelled text to compute the ratios; a logistic regression on the scaled features is then fitted to
a bounded sample. N-grams are hashed into a fixed number of buckets, which bounds the model size.

Each feature is ``count / (count + length / 1000)``, a saturating function of n-gram density.
Binary presence features would penalise long texts, which contain nearly every n-gram somewhere.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline.llm import arrays
from gateline.llm.columns import null_to_empty
from gateline.llm.scratch import TempTableStore
from gateline.sources.literals import literal_table

_HASH_BITS = 21
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
# An n-gram that occurs once per this many characters has a feature value of 0.5.
_HALF_DENSITY = 1000
# Features are quantised to integer multiples of this, so sums do not depend on summation order.
_QUANTIZATION_STEP = 1 / 64
# Each task's partial sums are split into this many blocks and shuffled to up to as many tasks.
_NUM_BLOCKS = 256
# Log-ratios of smaller magnitude are set to 0. With enough labels, the most common n-grams would
# all be statistically significant and would use up the sample while adding almost no signal.
_MIN_LOG_RATIO = 1.0
# Prior log-odds that a text is toxic, equivalent to a probability of 0.1.
_PRIOR_LOG_ODDS = -math.log(9)
_MODEL_SCHEMA = (
    "orders array<int>, bias double, slots array<int>, weights array<double>"
)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Linear model whose logit is ``bias`` plus the dot product of features and ``weights``."""

    orders: tuple[int, ...]
    bias: float
    weights: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability that the text as a whole is toxic.

        Null or empty texts have no n-grams and are scored from the bias alone. Long texts are not
        truncated. Identical texts get identical scores, and empty input gives empty output. An
        existing ``score`` column is overwritten; all other columns are preserved.
        """
        orders, bias = self.orders, self.bias
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            weights = broadcast_weights.value
            bucket_mask = broadcast_weights.value != 0
            logits = np.full(len(texts), bias)
            for batch_slice in arrays.iter_batch_slices(texts):
                row_ids, buckets, values = _extract_features(
                    texts[batch_slice], orders, bucket_mask
                )
                logits[batch_slice] += np.bincount(
                    row_ids, weights[buckets] * values, len(texts[batch_slice])
                )
            return pa.array(_sigmoid(logits))

        # Mark the UDF nondeterministic, or Spark would inline it into score filters and run it twice.
        return docs.withColumn(
            "score", predict_toxicity.asNondeterministic()(null_to_empty(text))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        buckets = np.flatnonzero(self.weights)
        row = (list(self.orders), self.bias, buckets, self.weights[buckets])
        literal_table(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        orders, bias, buckets, values = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        weights = np.zeros(_NUM_HASH_BUCKETS)
        weights[buckets] = values
        return cls(tuple(orders), bias, weights)


def fit_toxicity(
    examples: DataFrame,
    *,
    text: str = "text",
    label: str = "toxic",
    orders: Sequence[int] = (4, 6, 8),
    min_evidence: float = 5.0,
    penalty: float = 3.0,
    sample_features: int = 2_000_000,
) -> ToxicityModel:
    """Train on texts whose ``label`` is 1 (toxic) or 0. Other labels and nulls are ignored.

    Examples are deduplicated by text and label, since duplicates add no evidence.
    With no examples every score is 0.1, so a downstream filter rejects nothing.

    Args:
        orders: N-gram lengths, in characters of the lowercased text.
        min_evidence: Minimum likelihood-ratio statistic. Below it, an n-gram's ratio is treated as
            noise and set to 0. Long texts have thousands of these, which would mask the signal.
        penalty: L2 regularisation strength of the logistic regression.
        sample_features: Approximate number of nonzero features in the regression sample, which
            also bounds its number of texts. Texts are sampled by hash. The ratios use all texts.
    """
    spark = examples.sparkSession
    orders = tuple(orders)
    examples = examples.select(null_to_empty(text), F.col(label).cast("int")).toDF(
        "text", "toxic"
    )
    with TempTableStore(spark, "toxicity") as temp_tables:
        examples = temp_tables.store(examples.filter(F.col("toxic").isin(0, 1)))
        examples = temp_tables.store(examples.distinct())
        ratios = _compute_log_count_ratios(examples, orders, min_evidence)
        features = temp_tables.store(
            examples.select(
                F.xxhash64("text", "toxic").alias("lot"),
                "toxic",
                _selected_features_column(spark, orders, ratios != 0).alias("features"),
            )
        )
        (total_features,) = features.agg(F.sum(F.size("features") + 1)).first()
        if not total_features:
            return ToxicityModel(orders, _PRIOR_LOG_ODDS, ratios)
        is_sampled = (
            F.pmod("lot", F.lit(1 << 32)) < (1 << 32) * sample_features / total_features
        )
        sample = features.filter(is_sampled).toArrow().sort_by("lot")
    feature_lists = sample["features"].combine_chunks()
    buckets, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    used_buckets, col_ids = np.unique(buckets, return_inverse=True)
    row_ids = feature_lists.value_parent_indices().to_numpy()
    labels = sample["toxic"].to_numpy().astype(float)
    bias, coefficients = _fit_logistic_regression(
        row_ids, col_ids, values * ratios[buckets], labels, penalty
    )
    weights = np.zeros(_NUM_HASH_BUCKETS)
    weights[used_buckets] = coefficients * ratios[used_buckets]
    return ToxicityModel(orders, bias, weights)


def _extract_features(
    texts: pa.Array, orders: tuple[int, ...], bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return nonzero features as sorted (row, bucket, value) arrays, optionally masked by bucket."""
    # Pad with spaces and map line breaks to spaces, so a word has the same n-grams in any position.
    padded = [f" {text.lower()} " if text else "" for text in texts.to_pylist()]
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), ord(" ")
    )
    lengths = np.array([len(text) for text in padded])
    char_row_ids = np.repeat(np.arange(len(padded)), lengths)
    hashes = np.zeros(len(code_points), np.uint64)
    packed_keys = []
    for order in range(1, max(orders) + 1):
        last_chars = code_points[order - 1 :]
        hashes = hashes[: len(last_chars)]
        hashes += last_chars
        hashes *= arrays.MULTIPLIER
        if order in orders:
            buckets = (hashes >> (64 - _HASH_BITS)).view(np.int64)
            starts = (
                np.arange(len(buckets))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask[buckets])
            )
            starts = starts[char_row_ids[starts] == char_row_ids[starts + order - 1]]
            packed_keys.append(char_row_ids[starts] << _HASH_BITS | buckets[starts])
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    row_ids = packed_keys >> _HASH_BITS
    return (
        row_ids,
        packed_keys & (_NUM_HASH_BUCKETS - 1),
        counts / (counts + lengths[row_ids] / _HALF_DENSITY),
    )


def _compute_log_count_ratios(
    examples: DataFrame, orders: tuple[int, ...], min_evidence: float
) -> np.ndarray:
    """Return each bucket's log-ratio of mean feature value in toxic versus clean texts."""
    is_toxic = F.col("toxic") == 1
    totals = np.array(examples.agg(F.count_if(~is_toxic), F.count_if(is_toxic)).first())
    ratios = np.zeros(_NUM_HASH_BUCKETS)
    if totals.all():
        compute_ratios = partial(
            _compute_significant_ratios, totals=totals, min_evidence=min_evidence
        )
        significant_ratios = (
            examples.mapInArrow(
                partial(_sum_features, orders=orders), "block long, sums binary"
            )
            .repartition("block")
            .mapInArrow(compute_ratios, "slot long, ratio double")
            .toArrow()
        )
        ratios[significant_ratios["slot"].to_numpy()] = significant_ratios[
            "ratio"
        ].to_numpy()
    return ratios


def _sum_features(
    batches: Iterable[pa.RecordBatch], orders: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's features by bucket and label, and yield the sums as compressed blocks."""
    sums = np.zeros(2 * _NUM_HASH_BUCKETS, np.uint32)
    for batch in batches:
        for batch_slice in arrays.iter_batch_slices(batch["text"]):
            row_ids, buckets, values = _extract_features(
                batch["text"][batch_slice], orders
            )
            labels = batch["toxic"][batch_slice].to_numpy()[row_ids]
            np.add.at(
                sums,
                2 * buckets + labels,
                np.rint(values / _QUANTIZATION_STEP).astype(np.uint32),
            )
    blocks = [
        pa.compress(block, "zstd", asbytes=True)
        for block in np.split(sums, _NUM_BLOCKS)
    ]
    yield pa.record_batch({"block": np.arange(_NUM_BLOCKS), "sums": blocks})


def _compute_significant_ratios(
    batches: Iterable[pa.RecordBatch], totals: np.ndarray, min_evidence: float
) -> Iterator[pa.RecordBatch]:
    """Yield the significant log-ratios (G-test), given the clean and toxic counts in ``totals``."""
    block_size = _NUM_HASH_BUCKETS // _NUM_BLOCKS
    block_sums = defaultdict(float)
    for batch in batches:
        for block_id, compressed in zip(
            batch["block"].to_pylist(), batch["sums"], strict=True
        ):
            sums = np.frombuffer(
                pa.decompress(compressed.as_py(), 8 * block_size, "zstd"), np.uint32
            )
            block_sums[block_id] += sums.reshape(block_size, 2) * _QUANTIZATION_STEP
    for block_id, sums in block_sums.items():
        pooled_rate = sums.sum(axis=1, keepdims=True) / totals.sum()
        observed = np.hstack([sums, totals - sums])
        expected = np.hstack([totals * pooled_rate, totals * (1 - pooled_rate)])
        observed_to_expected = np.divide(
            observed, expected, out=np.ones_like(observed), where=observed > 0
        )
        g_statistic = 2 * (observed * np.log(observed_to_expected)).sum(axis=1)
        (log_ratios,) = np.diff(np.log((sums + 1) / (totals + 2))).T
        significant_indices = np.flatnonzero(
            (g_statistic >= min_evidence) & (abs(log_ratios) >= _MIN_LOG_RATIO)
        )
        yield pa.record_batch(
            {
                "slot": block_id * block_size + significant_indices,
                "ratio": log_ratios[significant_indices],
            }
        )


def _selected_features_column(
    spark: SparkSession, orders: tuple[int, ...], bucket_mask: np.ndarray
) -> Column:
    broadcast_mask = spark.sparkContext.broadcast(bucket_mask)

    @F.arrow_udf("array<struct<slot int, value double>>")
    def extract_selected_features(texts: pa.Array) -> pa.Array:
        chunks = []
        for batch_slice in arrays.iter_batch_slices(texts):
            row_ids, buckets, values = _extract_features(
                texts[batch_slice], orders, broadcast_mask.value
            )
            offsets = np.searchsorted(
                row_ids, np.arange(len(texts[batch_slice]) + 1)
            ).astype(np.int32)
            pairs = pa.StructArray.from_arrays(
                [buckets.astype(np.int32), values], ["slot", "value"]
            )
            chunks.append(pa.ListArray.from_arrays(offsets, pairs))
        return pa.concat_arrays(chunks)

    return extract_selected_features("text")


def _fit_logistic_regression(
    row_ids: np.ndarray,
    col_ids: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularised logistic regression and return its bias and coefficients.

    Takes a sparse matrix in COO format and runs Newton-CG until the improvement is negligible.
    """
    n_rows = len(labels)
    n_columns = col_ids.max(initial=-1) + 2
    row_ids, values = np.append(row_ids, np.arange(n_rows)), np.append(
        values, np.ones(n_rows)
    )
    col_ids = np.append(col_ids, np.full(n_rows, n_columns - 1))

    def matvec(coefficients: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, coefficients[col_ids] * values, n_rows)

    def rmatvec(row_values: np.ndarray) -> np.ndarray:
        return np.bincount(col_ids, row_values[row_ids] * values, n_columns)

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = _PRIOR_LOG_ODDS + matvec(coefficients)
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty / 2 * (
            coefficients**2
        ).sum()

    weights = np.zeros(n_columns)
    while True:
        probs = _sigmoid(_PRIOR_LOG_ODDS + matvec(weights))
        neg_gradient = rmatvec(labels - probs) - penalty * weights
        curvature = probs * (1 - probs)
        step = np.zeros(n_columns)
        residual = neg_gradient
        direction = neg_gradient
        while (residual_norm_sq := residual @ residual) > 1e-2 * (
            neg_gradient @ neg_gradient
        ):
            hessian_product = (
                rmatvec(curvature * matvec(direction)) + penalty * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / residual_norm_sq * direction
        current_loss = compute_loss(weights)
        if step @ neg_gradient <= 1e-5 * (current_loss + 1):
            return _PRIOR_LOG_ODDS + float(weights[-1]), weights[:-1]
        while compute_loss(weights + step) > current_loss - 1e-4 * (
            step @ neg_gradient
        ):
            step /= 2
        weights += step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
