"""Generate synthetic training examples for `pii.fit_pii_model` when no annotated data exists.

Fake names, addresses and phone numbers are injected into corpus texts, first with a context cue and
then without one. Hard negatives with the same formats, such as company names and order numbers, are
injected too. This teaches the CRF to recognise the cues, to rely on skip edges for mentions without
a cue, and not to tag ordinary corpus words. Real annotated texts can be added to improve the model.
"""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from closingbell.llm.frames import bounded_sample, with_struct_fields
from closingbell.llm.pii import MAX_EXAMPLE_CHARS, MAX_EXAMPLES
from closingbell.llm.pii_patterns import Span
from closingbell.llm.words import apply_text_udf
from closingbell.sources.scratch import stash

# Each entry is (PII kind or None for hard negatives, first-mention templates, repeat-mention
# templates). Square brackets mark the PII span. Every example uses the first two entries, which are
# the hardest to distinguish, and one of the others.
_PHRASE_TEMPLATES = (
    (
        "person",
        (
            "Mr. [{last}]|Mrs. [{last}]|Ms. [{first} {last}]|Dr. [{first} {last}]|Dr. [{last}]|"
            "Prof. [{last}]|Dear [{first} {last}],|my name is [{first} {last}]|"
            "Name: [{first} {last}]|signed by [{first} {last}]|contact [{first} {last}]|"
            "[{first} {last}] said|[{first} {last}], born|Herr [{last}]|Frau [{first} {last}]|"
            "Monsieur [{last}]|Madame [{first} {last}]|Señor [{last}]|Señora [{first} {last}]"
        ),
        "[{last}]|[{last}]|[{last}],|\n[{last}]|. [{last}]|[{first} {last}]|[{capitals}]",
    ),
    (
        None,
        (
            "{last}|in {last}|near {last}|Lake {last}|Mt. {last}|St. {last}|No. {last}|So. {last}|"
            "{first} {last} Ltd|{last} GmbH|the {first} {last}"
        ),
        "{last}|{last}|{last},|\n{last}|. {last}|{first} {last}|{capitals}",
    ),
    (
        "address",
        (
            "[{house} {last} Street]|[{house} {last} Road]|[{house} {first} {last} Avenue]|"
            "[{house} {last} Lane]|[{house} Rue {last}]|[Calle {last} {house}]|"
            "[{last} Straße {house}]"
        ),
        "",
    ),
    (
        "phone",
        (
            "call [{area}-{exchange}-{line}]|([{area}) {exchange}-{line}]|"
            "phone: [{area}{exchange}{line}]|Tel. [{area} {exchange} {line}]|"
            "mobile [{area}{exchange}{line}]|fax [{area}.{exchange}.{line}]"
        ),
        "[{area}-{exchange}-{line}]|[{exchange}-{line}]",
    ),
    (
        None,
        (
            "order {area}{exchange}{line}|page {house}|in {line}|{line}-{house}-{house}|"
            "{house},{area},{exchange}|{house}.{area}|part {exchange}-{line}|{house} {last}"
        ),
        "{area}{exchange}{line}|{exchange}-{line}",
    ),
)
_RESERVED_PHRASE_CHARS = 400
_EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, `end`: int>>"
)
_EXAMPLE_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
    }
)


def generate_surrogate_examples(
    documents: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Deterministically sample up to `max_examples` short texts and inject fake PII at `spans`."""
    short_docs = documents.filter(
        octet_length("text") <= MAX_EXAMPLE_CHARS - _RESERVED_PHRASE_CHARS
    )
    sample = bounded_sample(
        short_docs.select("doc_id", "text"), max_examples, "doc_id", "text"
    )
    example = apply_text_udf(
        lambda texts: pa.array(
            map(_inject_surrogates, texts.to_pylist()), _EXAMPLE_ARROW_TYPE
        ),
        _EXAMPLE_SCHEMA,
    )
    return stash(with_struct_fields(sample, example).drop("doc_id"))


def _inject_surrogates(text: str) -> tuple[str, list[Span]]:
    rng = random.Random(text)
    segments: list[tuple[str | None, str]] = [
        (None, segment) for segment in re.split(r" (?=[^\W\d])", text)
    ]
    for kind, intro_templates, repeat_templates in (
        *_PHRASE_TEMPLATES[:2],
        rng.choice(_PHRASE_TEMPLATES[2:]),
    ):
        values = _generate_fake_values(rng)
        repeats = rng.choices(repeat_templates.split("|"), k=rng.randrange(4))
        for template in filter(
            None, [rng.choice(intro_templates.split("|")), *repeats]
        ):
            segments.insert(
                rng.randrange(len(segments) + 1), (kind, template.format(**values))
            )
    output, spans = "", []
    for kind, segment in segments:
        output += " " if output and not segment.startswith(("\n", ". ")) else ""
        if kind:
            prefix, entity, segment = re.split(r"[\[\]]", segment)
            output += prefix + entity
            spans.append(Span(kind, len(output) - len(entity), len(output)))
        output += segment
    return output, spans


def _generate_fake_values(rng: random.Random) -> dict[str, str | int]:
    def generate_name() -> str:
        n_syllables = rng.randint(2, 4)
        return "".join(
            rng.choice("bdklmnprstvz") + rng.choice("aeiou") for _ in range(n_syllables)
        )

    last_name = generate_name()
    return {
        "first": generate_name().title(),
        "last": last_name.title(),
        "capitals": last_name.upper(),
        "house": rng.randint(1, 10 ** rng.randint(1, 3)),
        "area": rng.randint(200, 999),
        "exchange": rng.randint(200, 999),
        "line": rng.randint(1000, 9999),
    }
