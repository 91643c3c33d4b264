"""Identify the language of web pages from their text, markup and URL.

The posterior of a language is the product of three kinds of evidence:

- the likelihood of the visible text under a byte trigram model;
- the likelihood of the language tag in the markup. Tag frequencies per language are estimated from
  the crawl, so a tag that templates set by default carries little weight;
- a hierarchical prior for the page's host: the language distribution of its other pages, smoothed
  in turn towards the other hosts in its domain, the other domains under its top-level domain (TLD),
  and finally the TLD's national languages and the whole crawl.

The text likelihood therefore dominates for long texts, while short ones rely on the tag and prior.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from closingbell.llm.frames import with_struct_fields
from closingbell.llm.words import (
    matrix_to_lists,
    join_texts,
    apply_text_udf,
    iter_text_chunks,
)
from closingbell.operators.joins import join_lookup
from closingbell.sources.scratch import stash

MAX_LANGUAGES = 256

# For each language, the TLDs of the countries where it is a national language.
COUNTRY_TLDS = {
    "de": ("at", "ch", "de"),
    "en": ("au", "ca", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("be", "ca", "ch", "fr"),
    "it": ("ch", "it"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("be", "nl"),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 15
# Weight of the parent prior, as a pseudo-count of pages, hosts or domains.
_SMOOTHING = 4.0
_COUNTRY_LANGUAGE_SHARE = 0.7
_TAG_RELIABILITY = 0.9
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_LANG_TAG_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
# Matches comments, scripts, styles, boilerplate elements, remaining tags and character references.
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|[^<>]*>)"
    r"|&#?\w{1,10};"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed byte trigram buckets."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a byte trigram model on `text` labelled by `lang`, ignoring rows where either is null.

    The model has a fixed size per language. More than `MAX_LANGUAGES` labels raise `ValueError`.
    """
    labelled = documents.select("lang", "text").dropna()
    distinct_languages = (
        documents.select("lang").dropna().distinct().limit(MAX_LANGUAGES + 1)
    )
    languages = sorted(row.lang for row in distinct_languages.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it a language code?"
        )
    shape = (len(languages), 1 << _BUCKET_BITS)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for texts in iter_text_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    buckets, _ = _hash_trigrams(texts)
                    counts[languages.index(language)] += np.bincount(
                        buckets, minlength=shape[1]
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
        )

    partial_counts = labelled.mapInArrow(count_trigrams, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    # Reserve equal probability mass for unseen trigrams in every language, regardless of data size.
    probabilities = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / shape[1]
    )
    return LanguageModel(tuple(languages), np.log(probabilities).astype(np.float32))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one language prediction per page, retaining only `page_id` and `url` from the input.

    `lang` is the most probable of the model's languages, with ties broken alphabetically, and
    `confidence` is its posterior. `text_lang` and `declared_lang` are based on the text alone and
    the markup alone; they are null if the page has no text or no tag, respectively. Missing
    evidence, such as a null url or html or a tag unknown to the model, is ignored. Duplicate rows
    are each counted and each get a result. A model without languages returns nulls, and empty input
    returns an empty result. Pages are never truncated.
    """
    languages = model.languages
    declared_tags = (
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _LANG_TAG_PATTERNS
    )
    pages = pages.select(
        "page_id", "url", "html", lower(coalesce(*declared_tags)).alias("tag")
    )
    if not languages:
        return _select_predictions(
            pages, languages, *[lit(None).cast("array<double>")] * 2
        )

    text = regexp_replace("html", _BOILERPLATE_PATTERN, " ")
    text_scores = apply_text_udf(
        lambda texts: _compute_text_likelihoods(texts, model),
        "votes array<double>, n double",
        text,
    )
    host = coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    pages = stash(
        with_struct_fields(pages.withColumn("host", host), text_scores).drop("html")
    )

    (crawl_votes,) = pages.agg(_sum_votes(col("votes"), languages)).first()
    crawl_prior = lit(
        [(votes + 1) / (sum(crawl_votes) + len(languages)) for votes in crawl_votes]
    )
    host_priors = stash(
        _host_priors(pages.filter(col("host") != ""), languages, crawl_prior)
    )
    # The tag table is safe to broadcast: it has at most one row per model language.
    pages = join_lookup(pages, host_priors, ["host"], "left").join(
        broadcast(_tag_likelihoods(pages, languages)), "tag", "left"
    )
    prior = coalesce(
        _leave_one_out_posterior(col("host_votes"), col("votes"), col("wider")),
        crawl_prior,
    )
    uniform_likelihood = lit([1.0] * len(languages))
    text_likelihood = when(col("n") > 0, col("votes"))
    joint = _multiply_arrays(
        _multiply_arrays(prior, coalesce("from_tag", uniform_likelihood)),
        coalesce(text_likelihood, uniform_likelihood),
    )
    return _select_predictions(
        pages.withColumn("joint", joint), languages, col("joint"), text_likelihood
    )


def _select_predictions(
    pages: DataFrame, languages: Sequence[str], joint: Column, text_likelihood: Column
) -> DataFrame:
    def predict_language(scores: Column) -> Column:
        position = array_position(scores, array_max(scores)).cast("int")
        return get(lit(list(languages)).cast("array<string>"), position - 1)

    return pages.select(
        "page_id",
        "url",
        predict_language(joint).alias("lang"),
        (array_max(joint) / _array_sum(joint)).alias("confidence"),
        predict_language(text_likelihood).alias("text_lang"),
        col("tag").alias("declared_lang"),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the trigrams centred on letters, and each text's offset in them."""
    joined = join_texts(texts)
    data = np.frombuffer(b" " + joined.data.translate(_LETTERS_ONLY), np.uint8).astype(
        np.uint32
    )
    letter_positions = np.flatnonzero(data[1:-1] != ord(" "))
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[letter_positions]
    return trigrams * 0x9E3779B1 >> (32 - _BUCKET_BITS), np.searchsorted(
        letter_positions, joined.borders
    )


def _compute_text_likelihoods(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Return each text's likelihoods, normalised to sum to `n` (1, or 0 if it has no letters)."""
    buckets, offsets = _hash_trigrams(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    log_prob_sums = [
        np.bincount(text_indices, log_probs[buckets], len(texts))
        for log_probs in model.log_probabilities
    ]
    # Divide by 3 because each byte appears in three strongly correlated trigrams.
    log_likelihoods = np.column_stack(log_prob_sums) / 3
    votes = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    has_letters = (np.diff(offsets) > 0).astype(float)
    votes *= (has_letters / votes.sum(axis=1))[:, None]
    return pa.record_batch(
        {"votes": matrix_to_lists(votes), "n": has_letters}
    ).to_struct_array()


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _multiply_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _sum_votes(votes: Column, languages: Sequence[str]) -> Column:
    return array(*(coalesce(F.sum(votes[i]), lit(0.0)) for i in range(len(languages))))


def _leave_one_out_posterior(
    group_votes: Column, member_votes: Column, parent_prior: Column
) -> Column:
    """Compute the Dirichlet posterior from a group's votes, excluding the current member's."""
    other_votes = zip_with(
        group_votes,
        member_votes,
        lambda total, member: greatest(total - member, lit(0)),
    )
    total_weight = _array_sum(group_votes) - _array_sum(member_votes) + _SMOOTHING
    smoothed_counts = zip_with(
        other_votes, parent_prior, lambda votes, prior: votes + _SMOOTHING * prior
    )
    return zip_with(
        smoothed_counts, array_repeat(total_weight, size(parent_prior)), try_divide
    )


def _host_priors(
    pages: DataFrame, languages: Sequence[str], crawl_prior: Column
) -> DataFrame:
    """Return each host's summed page votes (`host_votes`) and its parent prior (`wider`).

    Each group contributes one vote to its parent, so a large host cannot dominate its domain.
    """

    def aggregate_votes(members: DataFrame, level: str, key: Column) -> DataFrame:
        totals = members.groupBy(key.alias(level)).agg(
            _sum_votes(col("votes"), languages).alias(f"{level}_votes"),
            F.sum("n").alias("members"),
        )
        mean_votes = transform(
            f"{level}_votes", lambda total: total / greatest("members", lit(1))
        )
        return totals.withColumns(
            {"votes": mean_votes, "n": least("members", lit(1.0))}
        )

    def propagate_prior(
        members: DataFrame, groups: DataFrame, level: str, key: Column
    ) -> DataFrame:
        parents = groups.select(level, f"{level}_votes", "wider")
        prior = _leave_one_out_posterior(
            col(f"{level}_votes"), col("votes"), col("wider")
        )
        return join_lookup(members.withColumn(level, key), parents, [level]).withColumn(
            "wider", prior
        )

    # Take the last two labels, or three for a two-label public suffix, as in example.co.uk.
    domain = regexp_extract(
        "host", r"(?:^|\.)([^.]*(?:\.(?:ac|com?|gov|org))?(?:\.[^.]*)?)$", 1
    )
    tld = substring_index("domain", ".", -1)
    hosts = stash(aggregate_votes(pages, "host", col("host")))
    domains = aggregate_votes(hosts, "domain", domain)
    tlds = aggregate_votes(domains, "suffix", tld).withColumn(
        "wider", _tld_prior(languages, crawl_prior)
    )
    hosts = propagate_prior(
        hosts, propagate_prior(domains, tlds, "suffix", tld), "domain", domain
    )
    return hosts.select("host", "host_votes", "wider")


def _tld_prior(languages: Sequence[str], crawl_prior: Column) -> Column:
    """Build a TLD's prior by blending its national languages, if any, with the crawl prior."""
    national_flags = [
        col("suffix").isin(*COUNTRY_TLDS.get(language, ())) for language in languages
    ]
    national_flags = array(*national_flags).cast("array<double>")
    national_prior = zip_with(
        national_flags,
        array_repeat(_array_sum(national_flags), len(languages)),
        try_divide,
    )

    def blend(national_prob: Column, crawl_prob: Column) -> Column:
        return coalesce(
            _COUNTRY_LANGUAGE_SHARE * national_prob
            + (1 - _COUNTRY_LANGUAGE_SHARE) * crawl_prob,
            crawl_prob,
        )

    return zip_with(national_prior, crawl_prior, blend)


def _tag_likelihoods(pages: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Estimate P(tag | language) among tagged pages, as a `from_tag` array for each known tag."""
    pages_by_tag = pages.filter(col("tag").isin(*languages)).groupBy("tag")
    tag_counts = pages_by_tag.agg(
        _sum_votes(col("votes"), languages).alias("votes")
    ).select("tag", posexplode("votes").alias("at", "votes"))
    is_correct_tag = lit(list(languages))[col("at")] == col("tag")
    tag_prior = when(is_correct_tag, _TAG_RELIABILITY).otherwise(
        (1 - _TAG_RELIABILITY) / len(languages)
    )
    language_total = F.sum("votes").over(Window.partitionBy("at"))
    likelihood = (col("votes") + _SMOOTHING * tag_prior) / (language_total + _SMOOTHING)
    tag_counts = tag_counts.withColumn("share", likelihood)
    ordered_likelihoods = sort_array(collect_list(struct("at", "share")))
    return tag_counts.groupBy("tag").agg(ordered_likelihoods["share"].alias("from_tag"))
