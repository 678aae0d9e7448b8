"""Integration tests for the operators and pipeline on the sample tables, with production settings."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from closebook.definitions import load_sql_definition
from closebook.llm import queries
from closebook.llm.html_lines import parse_page
from closebook.llm.main_text import extract_article_lines
from closebook.llm.vocabularies import load_vocabulary
from closebook.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.llm.test_credentials import strong_spans
from tests.llm.test_fill_in_middle import digest, reference_transform
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.support import collect_multiset, collect_tuples


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return list(table(folder, "documents").text)


def table(folder, name):
    pdf = pd.read_parquet(f"{folder}/{name}.parquet")
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def by_id(result):
    return result.toPandas().sort_values(result.columns[0], ignore_index=True)


def test_token_counts_and_token_files_match_tokenizer(spark, folder, texts):
    encoded_docs = list(
        map(load_vocabulary(queries.BYTE_VOCABULARY).encode_whole, texts)
    )

    counts = by_id(queries.token_counts(spark, folder))
    file_index = by_id(queries.token_file_index(spark, folder))

    assert (
        list(counts.n_tokens)
        == list(file_index.n_tokens - 1)
        == list(map(len, encoded_docs))
    )
    assert list(counts.over_limit) == [len(ids) > 512 for ids in encoded_docs]
    assert list(file_index.start) == list(
        file_index.n_tokens.cumsum() - file_index.n_tokens
    )
    assert list(file_index.ids_crc32) == [
        zlib.crc32(np.array([*ids, 0], "<u4")) for ids in encoded_docs
    ]


def test_quality_verdicts_match_labels(spark, folder):
    verdicts = by_id(queries.quality_verdicts(spark, folder)).merge(
        table(folder, "labels")
    )

    retention_rate = verdicts[~verdicts.base_failed].groupby("quality").kept.mean()

    assert retention_rate[1] > 0.99 and retention_rate[0] < 0.05


def test_credential_report_hashes_strong_spans(spark, folder, texts):
    matches = [strong_spans(text, assign_group=0) for text in texts]
    serialized = [
        ",".join("{}:{}:{}".format(*span) for span in spans) for spans in matches
    ]

    report = by_id(queries.credential_report(spark, folder))

    assert list(report.base_sha256) == [
        sha256(spans.encode()).hexdigest() for spans in serialized
    ]
    assert (
        list(report.n_assign)
        == [spans.count("assign") for spans in serialized]
        != [0] * len(texts)
    )


def test_detects_held_out_toxic_documents(spark, test_data):
    folder = str(test_data / "sf0.1")
    scored = by_id(queries.toxicity_scores(spark, folder)).merge(
        table(folder, "labels")
    )

    positive_rate = scored[scored.held_out].groupby("toxic").predicted.mean()

    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id
    ]
    assert positive_rate[1] > 0.85 and positive_rate[0] < 0.01


def test_held_out_labels_do_not_affect_scores(spark, test_data, tmp_path):
    folder = str(test_data / "sf0.001")
    labels = table(folder, "labels")
    labels["toxic"] ^= np.array(
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels.doc_id]
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    table(folder, "documents").assign(lang="xx").to_parquet(
        tmp_path / "documents.parquet"
    )

    rescored = queries.toxicity_scores(spark, str(tmp_path))

    assert collect_multiset(rescored) == collect_multiset(
        queries.toxicity_scores(spark, folder)
    )


def test_language_model_scores_match_reference_sql(spark, folder):
    connection = duckdb.connect()
    connection.register("documents", table(folder, "documents"))
    expected = (
        connection.sql(load_sql_definition("language_model_scores"))
        .order("doc_id")
        .df()
    )

    scores = by_id(queries.language_model_scores(spark, folder))

    pd.testing.assert_frame_equal(scores, expected, check_dtype=False, rtol=1e-9)


def test_mined_rules_apply_only_when_no_site_rule_matches(spark, test_data):
    folder = str(test_data / "sf0.1")
    classified = by_id(queries.url_verdicts(spark, folder))
    verdict_by_rule = {
        site.host + site.path: site.verdict for site in queries.SITE_RULES
    }
    matched = classified[classified.rule.notna()]
    unmatched = classified[classified.rule.isna()]

    assert list(classified.page_id) == list(table(folder, "pages").page_id)
    assert list(matched.verdict) == list(matched.rule.map(verdict_by_rule))
    assert list(unmatched.verdict == "block") == list(unmatched.mined_rule.notna())
    assert set(unmatched.verdict) == {"allow", "block"}
    is_spam = unmatched.host.str.contains("|".join(queries.SPAM_WORDS))
    assert list(unmatched.verdict == "block") == list(is_spam)


def test_benchmark_leak_counts_match_substring_search(spark, folder, texts):
    items = table(folder, "benchmark").text

    leaks = by_id(queries.benchmark_leaks(spark, folder))

    assert list(leaks.n_items) == [
        sum(item in text for item in items) for text in texts
    ]


def test_infilled_documents_match_reference_and_round_trip(spark, folder):
    docs = table(folder, "documents")

    infilled = by_id(queries.infilled_documents(spark, folder))

    expected = [reference_transform(*row)[-1] for row in zip(docs.doc_id, docs.text)]
    assert list(infilled.output_sha256) == list(map(digest, expected))
    assert list(infilled.restored_sha256) == list(map(digest, docs.text))


def test_extracts_article_text_with_or_without_semantic_markup(spark, folder):
    pages = table(folder, "pages").html
    articles = [
        re.sub("<.*?>", " ", re.split("</?article>", page)[1]) for page in pages
    ]
    expected = [" ".join(html.unescape(article).split()) for article in articles]
    semantic_tag_pattern = r'(?:article|nav|footer|div class="ad")>'

    extracted = by_id(queries.page_texts(spark, folder))

    assert list(extracted.text) == expected and list(extracted.n_chars) == list(
        map(len, expected)
    )
    plain_div_texts = [
        " ".join(
            extract_article_lines(
                parse_page(re.sub(semantic_tag_pattern, "div>", page))
            )
        )
        for page in pages
    ]
    assert np.mean(np.array(plain_div_texts) == expected) > 0.98


def test_each_pipeline_stage_makes_only_its_expected_changes(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder), name))
    pieces = outputs.pop().toPandas()
    raw, filtered, deduplicated, decontaminated, masked = map(by_id, outputs)
    items = table(folder, "benchmark").text
    encode = load_vocabulary(queries.WORD_VOCABULARY).encode_whole

    assert all(output.dtypes == docs.dtypes for output in outputs)
    assert (
        len(raw)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        == len(masked)
    )
    keep_mask = [is_kept for *_, is_kept in brute_force_clusters(filtered.text, 5)]
    assert list(deduplicated.doc_id) == list(filtered.doc_id[keep_mask])
    assert list(decontaminated.text) == [
        text for text in deduplicated.text if not any(item in text for item in items)
    ]
    assert list(decontaminated.text != masked.text) == [
        bool(strong_spans(text)) for text in decontaminated.text
    ]
    assert not any(map(strong_spans, masked.text)) and all(
        masked.n_chars == masked.text.str.len()
    )
    assert list(pieces.groupby("doc_id").length.sum()) == [
        len(encode(text)) + 1 for text in masked.text
    ]


@pytest.mark.parametrize(
    ("rows", "left"), [(EDGE_CASE_ROWS, {1, 6, 7, None}), ([], set())]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows, left):
    make_edge_case_documents(spark, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    items = documents(spark, rows[2:6]).toDF("item_id", "text")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path))

    assert {doc_id for (doc_id,) in collect_tuples(pieces, "doc_id")} == left
