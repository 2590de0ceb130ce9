"""Test the corpus queries on the sample tables and the pipeline on synthetic cases."""

import html
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from searchtrail.llm import queries
from searchtrail.llm.warc_format import digest
from searchtrail.workspace import snapshot
from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import TEXT_SCHEMA, prose

DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def with_odd_rows(spark, folder, tmp_path_factory):
    texts = [None, None, "", " \t\n", "\x0bTwo\r\n words \xa0 ", "two words \xa0"]
    edge_cases_df = make_df(
        spark, [(-20 * n, text) for n, text in enumerate(texts, 1)], TEXT_SCHEMA
    )
    output_dir = tmp_path_factory.mktemp("tables")
    docs_df = queries.table(spark, folder, "documents").unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "path", sorted(queries.SQL_DIR.glob("*.sql")), ids=lambda p: p.stem
)
def test_query_matches_reference_sql(spark, with_odd_rows, path):
    result_df = getattr(queries, path.stem)(spark, with_odd_rows)
    assert_matches_sql(result_df, path.read_text(encoding="utf-8"), with_odd_rows)


def test_extracts_article_text_from_sample_pages(spark, folder):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page.page_id, page.url, text, len(text)

    pages = queries.table(spark, folder, "pages").collect()
    assert_rows(queries.page_texts(spark, folder), map(extract_article, pages))


def test_sample_pages_round_trip_through_warc(spark, folder):
    payloads = {
        p.page_id: p.html.encode()
        for p in queries.table(spark, folder, "pages").collect()
    }
    expected = [
        (n, len(p), digest(p), "response", None, "ok") for n, p in payloads.items()
    ]
    assert_rows(queries.archived_pages(spark, folder), expected)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder):
    items = [
        row.text.casefold()
        for row in queries.table(spark, folder, "benchmark").collect()
    ]
    expected = [
        (row.doc_id, any(item in row.text.casefold() for item in items))
        for row in queries.table(spark, folder, "documents").collect()
    ]
    flags_df = queries.benchmark_contamination(spark, folder).select(
        "doc_id", "contaminated"
    )
    assert any(flag for _, flag in expected)
    assert_rows(flags_df, expected)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    item = prose("item", 30)
    passage = prose("passage", 60)
    texts = {n: prose(n, 150) for n in range(20)}
    texts |= {20: None, 21: "123 456", 22: prose(0, 50, ("αι", "ος", "κα"))}
    texts |= {30: texts[0], 31: f"{texts[1].upper()} ed"}
    texts |= {
        40: f"{texts[2][:99]} {passage}",
        41: f"{prose(41, 90)}\n{passage}",
        42: passage,
    }
    texts |= {50: f"{prose(50, 90)} {item.upper()}!"}
    rows = [
        (n, text, "aa" if n < 19 else None, None, 0, "mine", 1)
        for n, text in texts.items()
    ]
    docs_df = make_df(
        spark, rows + rows[:1], f"{DOCUMENT_SCHEMA}, score string, removed int"
    )
    benchmark_df = make_df(spark, [(1, item)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    remaining_ids, expected_dtypes, dropped_by_stage = set(texts), docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage_input_df, docs_df = docs_df, snapshot(
            stage(spark, docs_df, str(tmp_path))
        )
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{20, 21, 22}, {30, 31}, {42}, {50}, set()]
    expected = texts | {41: prose(41, 90)}
    assert_rows(
        stage_input_df,
        [
            (n, expected[n], "aa", None, len(expected[n]), "mine", 1)
            for n in remaining_ids
        ],
    )
    assert docs_df.filter(F.col("sequence_tokens") > F.col("sequence_length")).isEmpty()


@pytest.mark.parametrize("stated", [None, "aa"])
def test_language_filter_keeps_texts_without_usable_training_data(spark, stated):
    rows = [
        (1, prose(1, 50), None),
        (2, "é", None),
        (3, "12 ?", stated),
        (4, None, stated),
    ]
    docs_df = make_df(spark, rows, f"{TEXT_SCHEMA}, lang string")
    assert_rows(corpus_pipeline.keep_known_languages(spark, docs_df, ""), rows[:2])


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "benchmark": "item_id int, text string",
    }.items():
        make_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
