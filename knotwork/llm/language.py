"""Language identification using string kernels (Ionescu, Popescu and Cahill, 2014) with a Nyström approximation.

Each language has a one-vs-rest kernel ridge regression over the kernel values against a small set of landmark texts.
"""

import logging
import zlib
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.learning.matrices import sum_over_batches
from knotwork.llm.columns import ROW, unpack_row, pack_row
from knotwork.llm.spectrum import SLOT_BITS, Spectra, iter_spectra
from knotwork.plans.scratch import materialize, release
from knotwork.plans.skew import top_per_key

UNDETERMINED = "und"
# Softmax scale: regression outputs of 1 and 0 for two languages give a score ratio of e**6, about 400 to 1.
_KERNEL_GAMMA = 6.0


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with the landmarks' n-gram `slots` and per-slot `weights` derived from the dual coefficients.

    The model stores at most 2**20 values per language, regardless of corpus size.
    """

    languages: list[str]
    slots: np.ndarray
    weights: np.ndarray
    max_length: int

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        texts_per_language: int = 1000,
        max_languages: int = 256,
        landmarks: int = 512,
        max_length: int = 4,
        ridge: float = 0.3,
        seed: int = 0,
    ) -> Self:
        """Fit the model on `text` and `lang`, using n-grams of 1 to `max_length` bytes.

        The training set is a bounded, seeded sample: up to `texts_per_language` distinct, untruncated texts for each
        of the `max_languages` most frequent languages. Landmarks are drawn from it round-robin by language. Rows with
        a null label or no letters are ignored; if no rows remain, the model predicts `und` for every text.
        """
        valid_rows = labelled.select("text", F.col("lang").cast("string")).filter(
            F.col("lang").isNotNull() & _has_letter()
        )
        sample = materialize(
            _sample_per_language(valid_rows, texts_per_language, max_languages, seed)
        )
        languages = sorted(
            row["lang"] for row in sample.select("lang").distinct().collect()
        )
        if len(languages) == max_languages:
            logging.getLogger(__name__).warning(
                "Only the %d commonest languages are learned", max_languages
            )
        if not languages:
            return cls(
                [], np.empty(0, np.uint32), np.empty((0, 0), np.float32), max_length
            )

        slots, bitmaps = _build_landmark_bitmaps(
            sample.orderBy("turn", "lang").limit(landmarks), max_length
        )
        blocks = np.array_split(np.arange(len(slots)), len(slots) // 4096 + 1)
        landmark_kernel = sum(
            (bits := _unpack_bits(bitmaps[block])).T @ bits for block in blocks
        ).astype(np.float64)
        norms = np.sqrt(np.diag(landmark_kernel)).clip(1)
        products = _kernel_products(
            sample, languages, (slots, bitmaps, norms), max_length
        )
        release(sample)

        # Whitening with the landmark kernel matrix reduces the problem to ordinary ridge regression.
        eigenvalues, eigenvectors = np.linalg.eigh(
            landmark_kernel / np.outer(norms, norms)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        gram = whitening.T @ products[:, : len(norms)] @ whitening
        targets = whitening.T @ products[:, len(norms) :]
        dual_coefs = (
            whitening
            @ np.linalg.solve(gram + ridge * np.eye(len(gram)), targets)
            / norms[:, None]
        )
        weights = np.concatenate(
            [_unpack_bits(bitmaps[block]) @ dual_coefs for block in blocks]
        )
        return cls(languages, slots, weights.astype(np.float32), max_length)

    def predict(self, documents: DataFrame, min_output: float = -np.inf) -> DataFrame:
        """Add `lang_pred` and a `score` between 0 and 1 to each row, based only on its full `text`.

        The score is the predicted language's softmax probability over the regression outputs. A text that is null or
        has no letters is `und` with score 0. Ties go to the language that sorts first, and identical texts get
        identical results. Other columns pass through unless their names collide with the added ones. Empty input
        produces an empty result.

        The softmax only compares the known languages and does not show whether the text resembles any of them. The
        highest raw output does, so a text whose highest output is below `min_output` is also `und` with score 0.
        """
        languages = pa.array([*self.languages, UNDETERMINED])
        max_length = self.max_length
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.slots, self.weights)
        )

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            label_indices = np.full(len(texts), len(languages) - 1)
            scores = np.zeros(len(texts))
            non_null_indices = np.flatnonzero(np.asarray(texts.is_valid()))
            for batch_slice, spectra in iter_spectra(texts.drop_null(), max_length):
                outputs = spectra.times(
                    lambda slots: _lookup_slot_rows(
                        slots, *broadcast_model.value
                    ).astype(np.float64)
                )
                meets_threshold = outputs.max(axis=1) >= min_output
                row_indices = non_null_indices[batch_slice][meets_threshold]
                outputs = outputs[meets_threshold]
                label_indices[row_indices] = outputs.argmax(axis=1)
                exp_logits = np.exp(
                    _KERNEL_GAMMA * (outputs - outputs.max(axis=1, keepdims=True))
                )
                scores[row_indices] = 1 / exp_logits.sum(axis=1)
            return pa.StructArray.from_arrays(
                [languages.take(label_indices), scores], ["lang_pred", "score"]
            )

        text = F.when(
            _has_letter() & F.lit(bool(self.languages)), F.make_valid_utf8("text")
        )
        predictions = documents.select(
            pack_row(), predict_language(text).alias("found")
        ).select(ROW, "found.*")
        return unpack_row(predictions, "lang_pred", "score")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_per_language(
    labelled: DataFrame, texts_per_language: int, max_languages: int, seed: int
) -> DataFrame:
    """Sample the distinct texts with the smallest hashes in each `lang`, with their rank in `turn`.

    An approximate distinct count sets a hash threshold, so each language's task gets few more rows than it keeps.
    """
    hashed = labelled.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    language_counts = hashed.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("size")
    )
    top_languages = F.broadcast(
        language_counts.orderBy(F.desc("size"), "lang").limit(max_languages)
    )
    candidates = hashed.join(top_languages, "lang").filter(
        (F.col("draw") / 2.0**64 + 0.5) * F.col("size") < 1.3 * texts_per_language + 30
    )
    sample = top_per_key(
        candidates.distinct(), ["lang"], [F.asc("draw")], texts_per_language, "turn"
    )
    return sample.select("lang", "turn", F.make_valid_utf8("text").alias("text"))


def _build_landmark_bitmaps(
    landmarks: DataFrame, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots present in any landmark and, for each slot, a packed bitmap of the landmarks containing it."""

    @F.arrow_udf("binary")
    def encode_slot_bitmaps(texts: pa.Array) -> pa.Array:
        slots_per_text = (
            Spectra(texts[row : row + 1], max_length).slots for row in range(len(texts))
        )
        bitmaps = (
            np.packbits(np.bincount(slots, minlength=2**SLOT_BITS) > 0)
            for slots in slots_per_text
        )
        return pa.array([zlib.compress(bitmap, 1) for bitmap in bitmaps], pa.binary())

    def decode_bitmap(bitmap: bytes) -> np.ndarray:
        return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))

    bitmaps = sorted(
        bytes(row[0]) for row in landmarks.select(encode_slot_bitmaps("text")).collect()
    )
    slots = np.flatnonzero(reduce(np.bitwise_or, map(decode_bitmap, bitmaps))).astype(
        np.uint32
    )
    bit_groups = (
        [decode_bitmap(bitmap)[slots] for bitmap in bitmaps[start : start + 8]]
        for start in range(0, len(bitmaps), 8)
    )
    return slots, np.column_stack([np.packbits(bits, axis=0)[0] for bits in bit_groups])


def _kernel_products(
    sample: DataFrame, languages: list[str], landmarks: tuple, max_length: int
) -> np.ndarray:
    """Compute [K'K, K'Y], where K is the sample-by-landmark kernel matrix and Y holds the one-vs-rest labels."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)
    num_landmarks = len(landmarks[-1])

    def compute_batch_products(batch: pa.RecordBatch) -> np.ndarray:
        slots, bitmaps, norms = broadcast_landmarks.value
        spectra_batches = iter_spectra(batch["text"], max_length)
        kernel = [
            spectra.times(
                lambda query_slots: _unpack_bits(
                    _lookup_slot_rows(query_slots, slots, bitmaps)
                )
            )
            for _, spectra in spectra_batches
        ]
        kernel = np.concatenate(kernel) / norms
        labels = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        return kernel.T @ np.column_stack([kernel, labels])

    products = sum_over_batches(
        sample, compute_batch_products, (num_landmarks, num_landmarks + len(languages))
    )
    broadcast_landmarks.unpersist()
    return products


def _lookup_slot_rows(
    query_slots: np.ndarray, slots: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the row for each of `query_slots`, or zeros for slots that no landmark contains."""
    indices = np.searchsorted(slots, query_slots).clip(max=len(slots) - 1)
    return rows[indices] * (slots[indices] == query_slots)[:, None]


def _unpack_bits(packed_rows: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed_rows, axis=1).astype(np.float32)
