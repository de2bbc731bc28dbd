"""Language identification with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.draws import RowRandomGenerator
from tallyward.llm.arrays import flatten_bytes
from tallyward.llm.byte_network import ByteNetwork, train_network
from tallyward.operators.ordering import top_n_per_group
from tallyward.operators.skew import repartition_if_small

UNDETERMINED = "und"
EXCERPT_BYTES = 1_024

_LETTER_PATTERN = r"\p{L}"


class LanguageModel(NamedTuple):
    """Language labels in code-point order and their classifier. ``network`` is None if there are no labels."""

    languages: list[str]
    network: ByteNetwork | None


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    per_language: int = 1_000,
    max_documents: int = 50_000,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on a sample of ``text`` and ``lang``, skipping rows with a null language or no letters.

    The sample has up to ``per_language`` texts per language and ``max_documents`` in total, each contributing an
    excerpt at a random offset. Sampling depends only on the texts and ``seed``, so reruns produce the same weights.
    """
    labelled_docs = labelled_docs.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    # The sample cannot contain more languages than documents, which bounds the broadcast size.
    language_counts = (
        labelled_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_documents)
    )
    rng = RowRandomGenerator(seed, "text")
    text_bytes = F.col("text").cast("binary")
    # Downsample before the shuffle so that only a small candidate set is ranked for each language.
    is_candidate = F.pmod(rng.bits("shortlist"), "count") < 2 * per_language
    offset = F.pmod(
        rng.bits("excerpt"),
        F.greatest(F.length(text_bytes) - EXCERPT_BYTES, F.lit(0)) + 1,
    ).cast("int")
    excerpts = (
        labelled_docs.join(F.broadcast(language_counts), "lang")
        .filter(is_candidate & F.col("text").rlike(_LETTER_PATTERN))
        .select(
            "lang",
            rng.bits("sample").alias("lot"),
            F.substring(text_bytes, offset + 1, EXCERPT_BYTES).alias("excerpt"),
        )
    )
    ranked = top_n_per_group(excerpts.distinct(), ["lang"], ["lot"], per_language)
    sample = ranked.orderBy("rank_no", "lang").limit(max_documents).toArrow()
    if not sample.num_rows:
        return LanguageModel([], None)
    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = train_network(
        *flatten_bytes(sample["excerpt"]), class_ids, steps=steps, seed=seed
    )
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each row's full ``text`` as ``lang_pred`` and its probability as ``score``.

    Existing columns with those names are overwritten. The result is ``und`` and 0 if the text is null or has no
    letters, or if the model has no languages. Ties resolve to the language that sorts first. Predictions depend only
    on the text, so duplicate rows get the same result.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        # Column 0 is UNDETERMINED, which argmax selects only when all other probabilities are also zero.
        probabilities = np.zeros((len(texts), 1 + len(model.languages)))
        if model.network:
            probabilities[:, 1:] = model.network.classify(*flatten_bytes(texts))
        labels = pa.array([UNDETERMINED, *model.languages]).take(
            probabilities.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [labels, probabilities.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )

    prediction = predict(
        F.when(F.col("text").rlike(_LETTER_PATTERN), F.col("text"))
        .otherwise("")
        .cast("binary")
    )
    scored = repartition_if_small(docs).select(
        F.struct("*").alias("row"), prediction.alias("predicted")
    )
    row = (
        F.col("row")
        .withField("lang_pred", F.col("predicted.lang_pred"))
        .withField("score", F.col("predicted.score"))
    )
    return scored.select(row.alias("row")).select("row.*")
