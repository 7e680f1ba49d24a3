"""Language identification that combines evidence from a document's text, markup and URL."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.documents import (
    KEY,
    collect_dense_counts,
    key_columns,
    text_or_empty,
    exclude_by_keys,
)
from gridmetrics.llm.kernels.trigrams import NUM_FEATURES, count_by_label, sum_weights
from gridmetrics.operators.relational import join_dimension
from gridmetrics.sources.scratch import materialize

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65
MAX_LANGUAGES = 256
# Weight, in pseudo-documents, that each level of the host hierarchy gives to its parent's prior.
PRIOR_STRENGTH = 5.0

# Each byte appears in three overlapping trigrams, so each trigram is weighted by one third.
_TRIGRAM_WEIGHT = 1 / 3
# Fraction of each language's trigrams assumed to be noise.
_NOISE = 0.01
# Pseudocount of correct declarations per language, added to the corpus counts along with one incorrect declaration.
_AGREEMENT_PSEUDOCOUNT = 9.0
_HOST_LEVELS = ("suffix", "domain", "host")
_MAX_BROADCAST_BYTES = 4 << 20

_HOST_PATTERN = r"^(?:[^/?#]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
_SUFFIX_PATTERN = r"\.([^.]*)$"
# Match the last two labels, or three for country-code second-level domains such as co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]*(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]*)?)$"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html(?=\s)[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
)


@dataclass(frozen=True)
class LanguageModel:
    """Tempered log-likelihood ratios per language and trigram, relative to random bytes.

    The last language is :data:`UNDETERMINED`, the random-byte baseline, which scores highest when no other fits.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a trigram model on the ``text, lang`` rows with a known language. Supports up to 256 languages."""
    training_docs = labelled_docs.filter(F.col("lang") != UNDETERMINED)
    languages = sorted(
        row["lang"]
        for row in training_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    texts = training_docs.select(
        _index_of(languages, F.col("lang")).alias("label"),
        text_or_empty().alias("text"),
    )
    partial_counts = texts.mapInArrow(
        partial(count_by_label, len(languages)), "slot long, count long"
    )
    counts = collect_dense_counts(partial_counts, (len(languages), NUM_FEATURES))
    ratios = (1 - _NOISE) * NUM_FEATURES * counts / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ) + _NOISE
    weights = np.vstack([_TRIGRAM_WEIGHT * np.log(ratios), np.zeros(NUM_FEATURES)])
    return LanguageModel((*languages, UNDETERMINED), weights.astype(np.float32))


def declared_language(html: Column | str) -> Column:
    """Extract the declared language from the ``html`` tag, falling back to a ``meta`` tag and then to null."""
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_cols: Sequence[Column | str] = ("doc_id",),
    address: str | None = None,
    declared: str | None = None,
    prior_strength: float = PRIOR_STRENGTH,
) -> DataFrame:
    """Return each input row's ``id_cols``, most probable ``language``, ``confidence`` and ``text_language``.

    ``address`` names a column of URLs or hostnames, and ``declared`` a column of language tags. The posterior of a
    language is proportional to the product of:

    - the likelihood of ``text`` under ``model``, which alone determines ``text_language``;
    - the likelihood of the declared tag, estimated from how often corpus texts in that language use it;
    - a hierarchically smoothed prior over the corpus, domain suffix, domain and host. Each level adds the soft votes
      of its texts that the next level does not cover, and a text's own vote is excluded (leave-one-out).

    The text likelihood dominates for long texts, while short texts rely on the markup and the host prior. Votes
    are partially aggregated on the map side, and the join back to the documents salts skewed hosts.

    A text that matches no language is ``und``. A text that is null or has no letters has no ``text_language`` and
    no vote, and is classified from the remaining evidence. Null tags are ignored, and null addresses are treated
    as a single host. Ties are broken alphabetically. Duplicate rows each vote, other columns are ignored, and
    empty input produces empty output.
    """
    languages = model.languages
    n_languages = len(model.languages)
    host = (
        F.lower(F.regexp_extract(text_or_empty(address), _HOST_PATTERN, 1))
        if address
        else F.lit("")
    )
    tag = (
        F.regexp_substr(F.lower(declared), F.lit("[a-z]+"))
        if declared
        else F.lit(None).cast("string")
    )
    scored_docs = docs.select(
        F.struct(*id_cols).alias("ids"),
        host.alias("host"),
        F.when(tag.isNotNull(), _index_of(languages[:-1], tag)).alias("declared"),
        _score_texts(docs.sparkSession, model).alias("scores"),
    )
    zeros = F.array_repeat(F.lit(0.0), n_languages)
    evidence = materialize(
        scored_docs.withColumn("vote", F.coalesce(_softmax(F.col("scores")), zeros))
    )

    votes_by_tag = {
        row[0]: np.array(row[1])
        for row in evidence.groupBy("declared")
        .agg(_sum_elementwise("vote", n_languages))
        .collect()
    }
    confusion_matrix = np.array(
        [votes_by_tag.get(index, np.zeros(n_languages)) for index in range(n_languages)]
    )
    confusion_matrix += _AGREEMENT_PSEUDOCOUNT * np.eye(n_languages) + 1 / n_languages
    tag_score_table = _double_array(
        np.log(confusion_matrix / confusion_matrix.sum(axis=0)).ravel()
    )
    host_priors = _compute_host_priors(
        evidence, sum(votes_by_tag.values(), np.zeros(n_languages)), prior_strength
    )

    prior = _dirichlet_smooth(
        F.col("votes"), F.col("vote"), F.col("prior"), prior_strength
    )
    tag_scores = F.coalesce(
        F.slice(tag_score_table, F.col("declared") * n_languages + 1, n_languages),
        zeros,
    )
    log_joint = _add_arrays(
        _add_arrays(F.coalesce("scores", zeros), tag_scores),
        F.transform(prior, lambda prob: F.log(prob)),
    )
    combined = join_dimension(
        evidence, host_priors, ["host"], broadcast_limit=_MAX_BROADCAST_BYTES
    ).withColumn("joint", log_joint)

    def argmax_language(scores_col: str) -> Column:
        return F.get(
            F.lit(list(languages)),
            F.array_position(scores_col, F.array_max(scores_col)).cast("int") - 1,
        )

    confidence = F.round(F.array_max(_softmax(F.col("joint"))), 6)
    return combined.select(
        "ids.*",
        argmax_language("joint").alias("language"),
        confidence.alias("confidence"),
        argmax_language("scores").alias("text_language"),
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    address: str | None = None,
    declared: str | None = None,
) -> DataFrame:
    """Filter ``docs`` to rows that contain letters and are in one of ``languages`` with at least ``min_confidence``.

    All columns are preserved. ``languages`` defaults to all of the model's trained languages. Rows with the same ID
    and text are all dropped if any of them is rejected.
    """
    predictions = identify_languages(docs, model, key_columns(), address, declared)
    is_target_language = F.col("language").isin(
        list(model.languages[:-1] if languages is None else languages)
    )
    is_accepted = (
        is_target_language
        & (F.col("confidence") >= min_confidence)
        & F.col("text_language").isNotNull()
    )
    return exclude_by_keys(docs, predictions.filter(~is_accepted).select(*KEY))


def _score_texts(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_weights = spark.sparkContext.broadcast(model.weights)

    @F.arrow_udf("array<double>")
    def text_scores(texts: pa.Array) -> pa.Array:
        return sum_weights(broadcast_weights.value, texts)

    return text_scores(text_or_empty())


def _compute_host_priors(
    evidence: DataFrame, corpus_votes: np.ndarray, strength: float
) -> DataFrame:
    """Return each ``host`` with its total ``votes`` and a ``prior`` estimated from all other hosts."""
    n_languages = len(corpus_votes)
    host_parts = {
        "suffix": F.regexp_extract("host", _SUFFIX_PATTERN, 1),
        "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 1),
    }
    host_votes = materialize(
        evidence.groupBy("host")
        .agg(_sum_elementwise("vote", n_languages).alias("own"))
        .withColumns(host_parts)
    )
    prior = _dirichlet_smooth(
        F.col("votes"), F.col("own"), F.col("prior"), strength
    ).alias("prior")
    parent_level = None
    for depth in range(1, len(_HOST_LEVELS) + 1):
        level = host_votes.groupBy(*_HOST_LEVELS[:depth]).agg(
            _sum_elementwise("own", n_languages).alias("own")
        )
        if parent_level is None:
            level = level.withColumns(
                {
                    "votes": _double_array(corpus_votes),
                    "prior": F.array_repeat(F.lit(1 / n_languages), n_languages),
                }
            )
        else:
            level = join_dimension(
                level,
                parent_level,
                _HOST_LEVELS[: depth - 1],
                broadcast_limit=_MAX_BROADCAST_BYTES,
                source=host_votes,
            )
        parent_level = materialize(
            level.select(*_HOST_LEVELS[:depth], F.col("own").alias("votes"), prior)
        )
    return parent_level.select("host", "votes", "prior")


def _dirichlet_smooth(
    votes: Column, excluded_votes: Column, prior: Column, strength: float
) -> Column:
    """Return the Dirichlet posterior mean: ``prior`` weighted by ``strength``, updated with the non-excluded votes."""
    other_votes = F.zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )
    return _normalize(
        F.zip_with(other_votes, prior, lambda count, prob: count + strength * prob)
    )


def _softmax(scores: Column) -> Column:
    max_scores = F.array_repeat(F.array_max(scores), F.size(scores))
    return _normalize(
        F.zip_with(
            scores, max_scores, lambda score, max_score: F.exp(score - max_score)
        )
    )


def _normalize(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
    return F.zip_with(
        values,
        F.array_repeat(total, F.size(values)),
        lambda value, divisor: value / divisor,
    )


def _add_arrays(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def _sum_elementwise(column: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(column)[index]) for index in range(size)))


def _double_array(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value:.17e}' for value in values)})")


def _index_of(names: Sequence[str], name: Column) -> Column:
    """Return the zero-based index of ``name`` in ``names``, or ``len(names)`` if it is not found."""
    return F.pmod(
        F.array_position(F.lit([*names, ""]), name) - 1, F.lit(len(names) + 1)
    ).cast("int")
