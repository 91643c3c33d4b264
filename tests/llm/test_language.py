"""All pages and URLs in these tests are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32

from closingbell.llm import queries
from closingbell.llm.language import fit_language_model, identify_languages
from closingbell.llm.tables import Corpus
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import CLUSTER_LIKE_CONF, make_df, settings

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, prose(rng, 200, lang)) for lang in ("en", "de", "fr") for _ in range(20)
    ]
    return fit_language_model(
        make_df(spark, [*rows, (None, "x"), ("de", None)], "lang string, text string")
    )


def make_html_page(text: str = "", lang_tag: str | None = None) -> str:
    return f"<html{f' lang={lang_tag!r}' if lang_tag else ''}><body><p>{text}</p></body></html>"


def test_each_signal_determines_language_when_others_are_missing(spark, model):
    rng = random.Random(1)

    def make_site_pages(
        host: str, lang: str, lang_tag: str | None, n: int
    ) -> list[tuple]:
        return [
            (0, f"https://{host}/{i}", make_html_page(prose(rng, 60, lang), lang_tag))
            for i in range(n)
        ]

    crawl = make_site_pages("big.example.com", "en", "en", 200) + make_site_pages(
        "a.example.org", "de", "de", 40
    )
    crawl += [
        row
        for i in range(30)
        for row in make_site_pages(f"h{i}.example.net", "fr", "fr", 1)
    ]
    crawl += [
        row
        for i in range(30)
        for row in make_site_pages(f"site{i}.test", "de", None, 1)
    ]
    boilerplate = (
        f"<nav>{prose(rng, 300)}</nav><script>'</p>{prose(rng, 300)}'</script>"
    )
    cases = [
        (
            "text over tag and host",
            "https://big.example.com/x",
            make_html_page(prose(rng, 80, "fr"), "en"),
            "fr",
        ),
        (
            "text over furniture",
            None,
            make_html_page(prose(rng, 30, "de")) + boilerplate,
            "de",
        ),
        ("tag", None, make_html_page("", "FR-ca"), "fr"),
        ("meta tag", None, '<meta content="de" http-equiv="Content-Language">', "de"),
        ("host", "HTTP://user@A.example.org:80/x", make_html_page("123"), "de"),
        ("domain", "https://new.example.net/", make_html_page(), "fr"),
        ("learned suffix", "https://new.test/", make_html_page(), "de"),
        ("national suffix", "https://example.fr/", make_html_page(), "fr"),
        ("unknown tag", "https://a.example.org/", make_html_page("", "xx"), "de"),
        ("nothing", None, None, "en"),
        ("no address", "not a url", "", "en"),
        (
            "very long",
            "https://localhost",
            "<!--<" * 50_000 + "-->" + prose(rng, 300_000, "fr"),
            "fr",
        ),
    ]
    rows = crawl + [
        (page_id, url, html) for page_id, (_, url, html, _) in enumerate(cases, 1)
    ]
    rows += [(None, None, None)] * 2
    pages = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "host", "lang", "votes"
    ).repartition(4)
    with settings(spark, CLUSTER_LIKE_CONF):
        results = identify_languages(pages, model).collect()
    assert len(results) == len(rows) and all(
        1 / 3 <= row.confidence <= 1 for row in results
    )
    results_by_case = {cases[row.page_id - 1][0]: row for row in results if row.page_id}
    assert {name: row.lang for name, row in results_by_case.items()} == {
        case[0]: case[3] for case in cases
    }
    assert (results_by_case["tag"].text_lang, results_by_case["tag"].declared_lang) == (
        None,
        "fr",
    )
    assert (
        results_by_case["host"].confidence
        > results_by_case["national suffix"].confidence
    )


def test_downweights_lang_tag_shared_by_all_languages(spark, model):
    rng = random.Random(2)
    rows = [
        (0, f"https://{lang}.example.com/", make_html_page(prose(rng, 60, lang), "en"))
        for lang in ("en", "de", "fr") * 30
    ]
    pages = make_df(
        spark,
        [*rows, (1, "https://de.example.com/", make_html_page("", "en"))],
        PAGES_SCHEMA,
    )
    assert (
        identify_languages(pages, model).filter(col("page_id") == 1).first().lang
        == "de"
    )


def test_handles_empty_tables(spark, model):
    pages = make_df(spark, [(1, None, make_html_page("words"))], PAGES_SCHEMA)
    assert identify_languages(pages.limit(0), model).count() == 0
    untrained_model = fit_language_model(make_df(spark, [], "lang string, text string"))
    assert identify_languages(pages, untrained_model).first()[2:] == (
        None,
        None,
        None,
        None,
    )


def test_classifies_held_out_documents_from_text_only(spark, sample_tables):
    documents = Corpus(spark, sample_tables).documents
    is_held_out = crc32("text") % 4 == 0
    held_out = documents.filter(is_held_out)
    pages = held_out.selectExpr(
        "doc_id AS page_id", "string(null) AS url", "text AS html"
    )
    predictions = identify_languages(
        pages, fit_language_model(documents.filter(~is_held_out))
    )
    labels = dict(held_out.select("doc_id", "lang").collect())
    assert (
        np.mean([row.lang == labels[row.page_id] for row in predictions.collect()])
        > 0.97
    )


def test_query_identifies_language_of_every_page(spark, sample_tables):
    rows = queries.page_languages(spark, sample_tables).collect()
    assert len(rows) == Corpus(spark, sample_tables).pages.count()
    assert np.mean([row.lang == row.declared_lang for row in rows]) > 0.97
