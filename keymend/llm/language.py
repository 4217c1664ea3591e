"""Language identification with a byte-level convolutional network trained on labelled documents."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    isnotnull,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from keymend.llm.convnet import (
    PADDING_ID,
    WINDOW_SIZE,
    ByteConvNet,
    split_into_windows,
    fit,
)
from keymend.llm.frames import limit_batch_size, with_struct_fields
from keymend.operators.joins import broadcast_if_small

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"


class LanguageIdentifier(NamedTuple):
    """The language labels and the trained network, which is None if there was no training data."""

    languages: list[str]
    network: ByteConvNet | None


def train_identifier(
    labelled_docs: DataFrame,
    max_windows: int = 40_000,
    kernel_widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 600,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns only, ignoring rows with no label or no letters.

    ``max_windows`` caps the training sample collected to the driver. Windows are hash-sampled from
    all parts of all texts, stratified equally by language, and a duplicate window counts once.
    """
    valid_docs = labelled_docs.filter(
        isnotnull("lang") & col("text").rlike(LETTER_PATTERN)
    )
    texts = valid_docs.select("lang", col("text").cast("binary"))
    sample = _sample_windows(texts, max_windows, WINDOW_SIZE + max(kernel_widths) - 1)
    if not sample.num_rows:
        return LanguageIdentifier([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices = split_into_windows(
        sample["window"].combine_chunks(), max(kernel_widths)
    )
    first_indices = np.searchsorted(text_indices, np.arange(len(labels)))
    return LanguageIdentifier(
        list(languages),
        fit(windows[first_indices], labels, kernel_widths, filters_per_width, steps),
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its confidence ``score``.

    The score is the language's probability averaged over all bytes of the text, so it is low for
    both mixed-language and ambiguous texts. There is no shuffle and only the text is read, so
    null ids, duplicate rows and empty tables need no special handling. Ties are broken
    alphabetically. Texts that are null or contain no letters get ``und`` with score 0, as do all
    texts if the identifier had no training data.
    """
    limit_batch_size(docs.sparkSession)

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return _predict_languages(texts, identifier)

    # Mark the UDF nondeterministic so the optimizer does not rerun inference for a downstream filter.
    return with_struct_fields(docs, identify.asNondeterministic()("text"))


def _sample_windows(texts: DataFrame, max_windows: int, window_bytes: int) -> pa.Table:
    window_count = F.sum(ceil(length("text") / WINDOW_SIZE)).alias("available")
    language_counts = broadcast_if_small(texts.groupBy("lang").agg(window_count))
    windows_per_language = max_windows / max(language_counts.count(), 1)
    starts = sequence(lit(1), length("text"), lit(WINDOW_SIZE))
    # Expected rank of the window within its language, under a random ordering.
    rank = (xxhash64("seed", "start") / 2.0**64 + 0.5) * col("available")
    return (
        texts.join(language_counts, "lang")
        .withColumn("seed", xxhash64("text"))
        .withColumn("start", explode(starts))
        .filter(rank <= windows_per_language)
        .select(
            rank.alias("rank"),
            "lang",
            substring("text", col("start"), window_bytes).alias("window"),
        )
        .distinct()
        .orderBy("rank", "lang", "window")
        .limit(max_windows)
        .toArrow()
    )


def _predict_languages(texts: pa.Array, identifier: LanguageIdentifier) -> pa.Array:
    labels = [UNDETERMINED, *identifier.languages]
    weighted_probs = np.zeros((len(texts), len(labels)))
    if identifier.network:
        masked_texts = pc.if_else(
            pc.match_substring_regex(texts, LETTER_PATTERN), texts, ""
        )
        windows, text_indices = split_into_windows(
            masked_texts, identifier.network.width
        )
        window_lengths = (windows[:, :WINDOW_SIZE] != PADDING_ID).sum(
            axis=1, keepdims=True
        )
        np.add.at(
            weighted_probs[:, 1:],
            text_indices,
            identifier.network.probabilities(windows) * window_lengths,
        )
    totals = weighted_probs.sum(axis=1)
    scores = weighted_probs.max(axis=1) / np.where(totals > 0, totals, 1)
    predicted = pa.array(labels).take(weighted_probs.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [predicted, pa.array(scores)], ["lang_pred", "score"]
    )
