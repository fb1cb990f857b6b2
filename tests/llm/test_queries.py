"""Tests for the corpus jobs, run on the sample tables."""

import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from panelkit.llm import queries, statements
from tests.helpers import assert_same_rows, local, pairwise_auc


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.infilling_round_trip, statements.INFILLING_ROUND_TRIP_SQL),
    ],
    ids=[
        "repeated_passages",
        "near_duplicate_groups",
        "url_verdicts",
        "infilling_round_trip",
    ],
)
def test_job_matches_reference_sql(spark, small_tables, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{small_tables}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table().to_pandas()
    assert_same_rows(local(job(spark, small_tables)), expected)


def test_toxicity_model_is_unaffected_by_flipped_holdout_labels(
    spark, medium_tables, tmp_path
):
    labels = pd.read_parquet(f"{medium_tables}/labels.parquet")
    held_out = labels["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.assign(toxic=labels["toxic"] ^ held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    scores = (
        local(queries.toxicity_scores(spark, str(tmp_path)))
        .merge(labels)
        .query("held_out")
    )
    assert (
        len(scores) == held_out.sum()
        and pairwise_auc(scores["score"], scores["toxic"]) > 0.9
    )
    assert (scores["predicted"] == scores["toxic"]).mean() > 0.95


def test_source_mix_uses_no_python_udfs(spark, small_tables, capsys):
    mix_df = queries.source_mix(spark, small_tables)
    mix_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    sources = local(mix_df).groupby("source").agg({"size": "sum", "target": "first"})
    assert sources["target"].sum() == pytest.approx(sources["size"].sum())
    assert (sources["target"] / sources["size"]).max() <= 3


@pytest.fixture(scope="module")
def docs(small_tables) -> pd.DataFrame:
    return pd.read_parquet(f"{small_tables}/documents.parquet").sort_values(
        "doc_id", ignore_index=True
    )


def _checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_licenses_and_fingerprints_match_document_text(spark, small_tables, docs):
    licenses = local(queries.license_report(spark, small_tables), "doc_id")["license"]
    assert (
        list(licenses == "MIT")
        == list(docs["text"].str.contains("MIT License|Identifier: MIT"))
        and licenses.count()
    )
    fingerprints = local(queries.document_fingerprints(spark, small_tables), "doc_id")[
        "fingerprint"
    ]
    assert list(pd.factorize(fingerprints)[0]) == list(pd.factorize(docs["text"])[0])


def test_token_files_store_token_ids_in_doc_id_order(
    spark, small_tables, docs, plain_ids
):
    result = local(queries.token_file_round_trip(spark, small_tables), "doc_id")
    ids = docs["text"].map(plain_ids)
    assert list(result["n_tokens"]) == list(ids.map(len)) and list(
        result["ids_crc32"]
    ) == list(ids.map(_checksum))
    assert list(result["start"]) == list(ids.map(len).cumsum().shift(fill_value=0))


def test_packed_chunks_cover_documents_and_sequences_without_gaps(
    spark, small_tables, docs, plain_ids
):
    chunks = local(queries.packed_sequences(spark, small_tables))
    ids = {
        doc_id: [*plain_ids(text)[:-1], 1]
        for doc_id, text in zip(docs["doc_id"], docs["text"])
    }
    for chunk in chunks.itertuples():
        token_ids = ids[chunk.doc_id]
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(token_ids),
            _checksum(token_ids[chunk.start :][: chunk.length]),
        )
    for group_col, offset_col in {"doc_id": "start", "sequence_id": "offset"}.items():
        ordered = chunks.sort_values([group_col, offset_col])
        assert list(ordered.groupby(group_col)["length"].cumsum()) == list(
            ordered[offset_col] + ordered["length"]
        )
    assert (
        chunks["length"].sum() == sum(map(len, ids.values()))
        and (chunks["offset"] + chunks["length"]).max() <= 2048
    )


def test_shards_balance_bytes_and_colocate_duplicate_texts(spark, small_tables, docs):
    result = local(queries.balanced_shards(spark, small_tables), "doc_id")
    encoded = docs["text"].map(str.encode)
    assert list(result["size"]) == list(encoded.map(len) + 1) and set(
        result["law"]
    ) == {"bytes"}
    assert list(result["text_crc32"]) == list(encoded.map(zlib.crc32))
    assert set(result.groupby(docs["text"])["shard"].nunique()) == {1} and set(
        result["shard"]
    ) == set(range(8))
    assert list(result["slot"]) == list(result.groupby("shard").cumcount())
    max_group_size = result.groupby(docs["text"])["size"].sum().max()
    assert result.groupby("shard")["size"].sum().max() <= max(
        max_group_size, 1.001 * result["size"].sum() / 8
    )


def test_neighbour_search_has_high_recall_for_sampled_queries(spark, small_tables):
    vectors = pd.read_parquet(f"{small_tables}/embeddings.parquet").set_index("vec_id")[
        "embedding"
    ]
    result = local(
        queries.embedding_neighbours(spark, small_tables), "query_id", "rank"
    )
    hits = 0
    assert set(result["query_id"]) == {
        vec_id for vec_id in vectors.index if vec_id % 100 == 0
    }
    for query_id, neighbours in result.groupby("query_id"):
        diffs = np.stack(list(vectors)).astype(float) - vectors[query_id]
        distances = pd.Series(np.linalg.norm(diffs, axis=1), vectors.index).drop(
            query_id
        )
        np.testing.assert_allclose(neighbours["score"], distances[neighbours["vec_id"]])
        hits += neighbours["vec_id"].isin(distances.nsmallest(10).index).sum()
    assert hits >= 0.9 * 10 * result["query_id"].nunique()
