"""Word-level language identification for text that may contain code-switching.

Corpora are labelled per document, so the tagger is trained on synthetic sequences spliced from
short runs of differently labelled documents. Prediction labels every word of every text and needs
no shuffle.
"""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersentry.llm import batches
from ordersentry.llm.batches import (
    Words,
    run_start_mask,
    normalise_words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from ordersentry.llm.crf import WordTagger
from ordersentry.llm.frames import or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Size of a task's prediction batch, measured as text bytes times the number of languages.
_LATTICE_SIZE = 8 << 20
_MEAN_RUN_WORDS = 20
_SEQUENCE_WORDS = 48
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runs array<struct<lang: string, n_words: long>>"
)


def fit_language_model(
    docs: DataFrame,
    max_excerpts: int = 4000,
    excerpt_chars: int = 1000,
    epochs: int = 2,
    seed: int = 0,
) -> WordTagger | None:
    """Fit a tagger on ``text`` and non-null ``lang``; return None if no labelled text has a letter.

    Training uses a seeded sample of at most ``max_excerpts`` distinct texts, balanced across
    languages. Each contributes at most ``excerpt_chars`` characters from a seeded random offset.
    """
    labelled = docs.select("lang", F.make_valid_utf8("text").alias("text"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    if not lang_counts:
        return None

    # Scaling a text's hash by its language's row count approximates its rank within that language.
    text_hash = F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 1)
    lang_count = F.create_map(
        *(F.lit(value) for item in lang_counts.items() for value in item)
    )[F.col("lang")]
    start = 1 + text_hash % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpts = labelled.select(
        (text_hash / 2.0**63 * lang_count).alias("rank"),
        "lang",
        F.substring("text", start, excerpt_chars).alias("text"),
    )
    candidates = excerpts.filter(F.col("rank") < max_excerpts).distinct()
    sample = candidates.orderBy(*candidates.columns).limit(max_excerpts).toArrow()

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    words = normalise_words(split_words(sample["text"].combine_chunks()))
    sequences, word_labels = _simulate_code_switching(
        words, labels, np.random.default_rng(seed)
    )
    return WordTagger.fit(tuple(languages), sequences, word_labels, epochs)


def identify_languages(docs: DataFrame, model: WordTagger | None) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the single-language word ``runs`` per row.

    ``lang_pred`` is the language with the largest expected share of the words, with ties broken by
    name, and ``score`` is that share. Null texts and texts without letters get ``und`` with score
    0, as do all texts if ``model`` is None. Texts are never truncated, and duplicate rows each get
    a prediction. Other columns are ignored. Empty input yields no rows.
    """
    return docs.select("doc_id", _prediction_column(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_languages(
    docs: DataFrame,
    model: WordTagger | None,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    All columns are preserved. By default any language known to the model is accepted. Texts
    labelled ``und`` are always dropped.
    """
    is_accepted = F.col("found.lang_pred") != UNDETERMINED
    if languages is not None:
        is_accepted &= F.col("found.lang_pred").isin(list(languages))
    # The explode blocks predicate pushdown, which would duplicate the prediction UDF in the filter.
    prediction = F.explode(F.array(_prediction_column(model))).alias("found")
    scored = docs.select(F.struct("*").alias("row"), prediction)
    return scored.filter(is_accepted & (F.col("found.score") >= min_score)).select(
        "row.*"
    )


def _simulate_code_switching(
    words: Words, labels: np.ndarray, rng
) -> tuple[Words, np.ndarray]:
    """Split texts into random-length runs, shuffle them, and regroup into training sequences."""
    rows = words.rows
    starts = np.flatnonzero(
        run_start_mask(rows) | (rng.random(len(rows)) < 1 / _MEAN_RUN_WORDS)
    )
    run_order = rng.permutation(len(starts))
    word_order = concat_ranges(
        starts[run_order], np.diff(starts, append=len(rows))[run_order]
    )
    lengths = np.bincount(np.arange(len(rows)) // _SEQUENCE_WORDS)
    return (
        Words(words.vocabulary, words.ids[word_order], lengths),
        labels[rows[word_order]],
    )


def _prediction_column(model: WordTagger | None) -> Column:
    if model is None:
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array())
        return undetermined.cast(f"struct<{_PREDICTION_SCHEMA}>")

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = batches.slice_by_bytes(texts, _LATTICE_SIZE // len(model.languages))
        return pa.concat_arrays([_predict(chunk, model) for chunk in chunks])

    return predict(F.make_valid_utf8(or_empty("text")))


def _predict(texts: pa.Array, model: WordTagger) -> pa.StructArray:
    words = normalise_words(split_words(texts))
    rows = words.rows
    marginals = model.marginals(words)
    totals = np.stack(
        [np.bincount(rows, column, len(texts)) for column in marginals.T], axis=1
    )
    languages = pa.array([*model.languages, UNDETERMINED])
    predicted_ids = np.where(
        words.counts > 0, totals.argmax(axis=1), len(model.languages)
    )
    score = np.minimum(totals.max(axis=1) / np.maximum(words.counts, 1), 1.0)

    tags = marginals.argmax(axis=1)
    run_starts = np.flatnonzero(run_start_mask(tags) | run_start_mask(rows))
    runs = pa.StructArray.from_arrays(
        [languages.take(tags[run_starts]), np.diff(run_starts, append=len(tags))],
        ["lang", "n_words"],
    )
    run_offsets = lengths_to_offsets(
        np.bincount(rows[run_starts], minlength=len(texts))
    ).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            languages.take(predicted_ids),
            score,
            pa.ListArray.from_arrays(run_offsets, runs),
        ],
        ["lang_pred", "score", "runs"],
    )
