"""Tests for the built-in corpus queries and the pipeline on sample and empty tables."""

import re
import zlib
from collections import Counter
from html import unescape

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from flowguard.llm import __main__ as command
from flowguard.llm import queries
from flowguard.llm.tokenizer import default_model_path
from flowguard.sources.storage import materialize
from tests.compare import assert_same_rows, run_reference_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.rows import read_table, collect_rows

TABLES = ("documents", "labels", "embeddings", "pages")
EMPTY_INPUT_QUERIES = [
    corpus_pipeline.run,
    queries.source_mix,
    queries.url_verdicts,
    queries.document_licenses,
    queries.page_texts,
    queries.token_lengths,
    queries.quality_scores,
]


@pytest.fixture(scope="module")
def texts(tables):
    return {
        row["doc_id"]: row["text"]
        for row in read_table(tables, "documents").to_pylist()
    }


@pytest.fixture(scope="module")
def package():
    return SentencePieceProcessor(model_file=str(default_model_path()))


@pytest.fixture(scope="module")
def empty_results(run_ahead, spark, small_tables, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        pq.write_table(
            read_table(small_tables, name).slice(0, 0), tables_dir / f"{name}.parquet"
        )
    return run_ahead("job", lambda job: job(spark, str(tables_dir)).collect())


@pytest.mark.parametrize("job", EMPTY_INPUT_QUERIES)
def test_empty_input_returns_no_rows(empty_results, job):
    assert empty_results[job].result() == []


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.near_duplicate_embeddings]
)
def test_near_duplicate_queries_match_reference_sql(spark, tables, query):
    assert_same_rows(query(spark, tables).toArrow(), run_reference_sql(query, tables))


def test_cli_writes_query_result(spark, tables, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda name: spark)
    command.main(
        ["document_fingerprints", "--tables", tables, "--output", f"{tmp_path}/out"]
    )
    rows = pq.read_table(tmp_path / "out").to_pylist()
    pairs = {(texts[row["doc_id"]], tuple(row["fingerprint"])) for row in rows}
    assert (len(rows), len(pairs)) == (len(texts), len(set(texts.values())))


def test_source_mix_assigns_weights_round_robin(spark, tables, texts):
    rows = collect_rows(queries.source_mix(spark, tables), "source")
    assert {r["doc_id"]: r["size"] for r in rows} == {
        n: len(split_words(t)) for n, t in texts.items()
    }
    sources = list({row["source"]: row for row in rows}.values())
    assert sum(s["target"] for s in sources) == pytest.approx(
        1.5 * sum(r["size"] for r in rows)
    )
    weights = [(5, 2, 1)[n % 3] for n in range(len(sources))]
    target_per_weight = max(
        source["target"] / weight for source, weight in zip(sources, weights)
    )
    for source, weight in zip(sources, weights):
        source_rows = [row for row in rows if row["source"] == source["source"]]
        assert source["target"] == pytest.approx(
            min(weight * target_per_weight, 2 * source["source_size"])
        )
        deviation = abs(sum(row["taken"] for row in source_rows) - source["target"])
        assert deviation <= max(row["size"] for row in source_rows) / 2 + 1


def test_token_ids_and_lengths_match_sentencepiece(spark, tables, texts, package):
    expected = {doc_id: package.encode(text) for doc_id, text in texts.items()}
    rows = collect_rows(queries.encoded_documents(spark, tables))
    assert {row["doc_id"]: row["token_ids"] for row in rows} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )
    histogram = {
        r["length"]: r["documents"]
        for r in collect_rows(queries.token_lengths(spark, tables))
    }
    assert histogram == Counter(map(len, expected.values()))


def test_page_labels_are_joined_on_doc_id_in_url(spark):
    urls = [
        "a://h/en/1",
        "a://h/1.html?n=2",
        "a://h/2/",
        "a://h/3",
        "a://h/4",
        "a://1",
        None,
    ]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    labels = [(1, 1, 0), (2, 1, 0), (2, None, 1), (3, 0, None), (None, 0, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_by_url = dict(queries.label_pages(pages, labels).collect())
    assert labels_by_url == dict(zip(urls, [False, False, True, True]))


def test_document_licenses_match_notices_in_text(spark, tables, texts):
    family_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "proprietary",
    }
    actual = {
        r["doc_id"]: r["licenses"]
        for r in collect_rows(queries.document_licenses(spark, tables))
    }
    assert actual == {
        n: [family_by_notice[notice] for notice in family_by_notice if notice in text]
        for n, text in texts.items()
    }


def test_page_texts_match_article_content(spark, tables):
    def extract_article_text(html):
        markup = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", markup)
        )
        return "\n".join(filter(None, blocks))

    pages = read_table(tables, "pages").sort_by("page_id")["html"].to_pylist()
    rows = collect_rows(queries.page_texts(spark, tables), "page_id")
    assert [(r["text"], r["n_chars"]) for r in rows] == [
        (t, len(t)) for t in map(extract_article_text, pages)
    ]


def test_predicts_held_out_labels_without_leakage(spark, tables, tmp_path):
    labels = read_table(tables, "labels").to_pylist()
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    rows = collect_rows(queries.quality_scores(spark, tables), "doc_id")
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert all(rows_by_id[row["doc_id"]]["held_out"] for row in held_out)
    for quality in (0, 1):
        predictions = [
            rows_by_id[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(read_table(tables, "documents"), tmp_path / "documents.parquet")
    assert collect_rows(queries.quality_scores(spark, str(tmp_path)), "doc_id") == rows


def test_each_pipeline_stage_produces_expected_output(spark, tables, package, tmp_path):
    sample = read_table(tables, "documents")
    edge_case_rows = [
        {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    edge_case_rows.append(
        {"doc_id": -99, "text": "\n".join(sample["text"].to_pylist()[:3])}
    )
    sample = pa.concat_tables(
        [sample, sample[:20], pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )
    for name in ("score", "row", "identity", "key", "shard", "token_ids"):
        sample = sample.append_column(name, sample["lang"])
    docs, outputs = spark.createDataFrame(sample), {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, tables))
        outputs[name] = docs.toArrow()
    id_counts = {
        name: Counter(table["doc_id"].to_pylist()) for name, table in outputs.items()
    }
    assert all(
        outputs[name].column_names == sample.column_names for name in list(outputs)[:-1]
    )

    labels = read_table(tables, "labels").to_pylist()
    is_correct = [
        (row["doc_id"] in id_counts["quality"]) == row["quality"] for row in labels
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)

    pq.write_table(outputs["quality"], tmp_path / "documents.parquet")
    component_ids = run_reference_sql(queries.near_duplicate_documents, tmp_path)[
        "component_id"
    ]
    assert (
        id_counts["near_duplicates"]
        == Counter(set(component_ids.to_pylist()))
        != id_counts["quality"]
    )

    words_before, words_after = (
        sum(len(split_words(text)) for text in outputs[name]["text"].to_pylist())
        for name in ("near_duplicates", "mix")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert (
        id_counts["mix"].keys() < id_counts["near_duplicates"].keys()
        and max(id_counts["mix"].values()) == 2
    )

    encoded, mixed = (outputs[name].sort_by("doc_id") for name in ("encode", "mix"))
    assert encoded["token_ids"].to_pylist() == package.encode(mixed["text"].to_pylist())
