import zlib
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, size

from lakeworks.plans import documents, similarity
from lakeworks.retrieval import approximate
from lakeworks.retrieval.approximate import find_approximate_neighbours
from lakeworks.retrieval.corpus import split_passages
from lakeworks.retrieval.embedding import HashedWordsModel, embed_passages
from lakeworks.retrieval.index import PassageIndex
from lakeworks.retrieval.search import (
    nearest_permitted_vectors,
    rank_hits,
    generate_candidates,
)
from lakeworks.sources.tables import read_table
from lakeworks.workspace import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows,
    with_read_counter,
    data_files,
    rows,
    run_sql,
    table,
)


@dataclass(frozen=True)
class ConstantModel:
    """Stub that returns a constant vector, so tests can tell which model embedded a passage."""

    value: float
    name: str = "constant"
    dimensions: int = 1

    def load(self):
        return lambda texts: np.full((len(texts), 1), self.value)


@pytest.mark.parametrize(
    ("words", "sizes"),
    [(0, []), (1, [1]), (200, [200]), (201, [200, 41]), (361, [200, 200, 41])],
)
def test_passage_sizes(spark, words, sizes):
    df = table(spark, "text string", [("\n".join(map(str, range(words))),)])
    passages = split_passages(df).collect()
    assert [passage.word_count for passage in passages] == sizes
    assert all(int(p.chunk_text.split()[0]) == 160 * p.chunk_no for p in passages)


def test_default_model_captures_word_overlap_and_is_batch_invariant():
    encode = HashedWordsModel().load()
    base, same, other = encode(
        ["The pump leaks oil.", "the pump leaks OIL", "bills are overdue"]
    )
    assert base @ same == pytest.approx(1) and base @ other < 0.5
    assert (encode(["bills are overdue"])[0] == other).all()


@pytest.mark.parametrize(
    "model", [ConstantModel(float("nan")), ConstantModel(1, dimensions=2)]
)
def test_embed_passages_rejects_invalid_embeddings(spark, model):
    with pytest.raises(PySparkException, match="finite values per text"):
        embed_passages(table(spark, "chunk_text string", [("a",)]), model).collect()


def test_every_passage_is_embedded(spark, data_dir):
    embedded = documents.embed_chunks(spark, data_dir)
    sql = f"SELECT doc_id, chunk_no, 64 AS size FROM ({documents.CHUNK_DOCUMENTS_SQL})"
    sizes = embedded.select("doc_id", "chunk_no", size("embedding").alias("size"))
    assert_matches_sql(sizes, sql, data_dir)


def test_knowledge_base_indexes_redacted_passages_idempotently(spark, data_dir, folder):
    documents.build_knowledge_base(spark, data_dir, folder)
    index = documents.build_knowledge_base(spark, data_dir, folder)
    assert_matches_sql(
        index.drop("embedding"), documents.KNOWLEDGE_BASE_PASSAGES_SQL, data_dir
    )
    texts, vectors = zip(*rows(index.select("chunk_text", "embedding")))
    assert np.allclose(vectors, HashedWordsModel().load()(list(texts)), atol=1e-6)


def test_documents_are_read_once_for_hashing_and_once_for_embedding(
    spark, data_with, folder, monkeypatch
):
    data_dir = data_with(documents=[(n, f"pump {n % 8}") for n in range(10)])
    reads = spark.sparkContext.accumulator(0)
    read_corpus = documents._corpus
    monkeypatch.setattr(
        documents, "_corpus", lambda *args: with_read_counter(read_corpus(*args), reads)
    )
    for expected_reads in (20, 30):
        assert documents.build_knowledge_base(spark, data_dir, folder).count() == 8
        assert reads.value == expected_reads


@pytest.mark.parametrize(("wordings", "listed"), [(20, 4), (1, 5)])
def test_knowledge_base_handles_edge_cases_at_low_and_high_duplicate_rates(
    spark, data_with, folder, monkeypatch, wordings, listed
):
    def materialize_spy(df, purpose):
        materialized.append(materialize(df, purpose))
        return materialized[-1]

    materialized = []
    monkeypatch.setattr(documents, "materialize", materialize_spy)
    dropped = [(None, "no id"), (1, "No  ID"), (2, None), (3, " \n")]
    retained = [(4, "twice"), (4, "twice"), (5, "own"), (5, "TWICE"), (6, "last")]
    filler_docs = [(10 + n, f"pump {n % wordings}") for n in range(20)]
    data_dir = data_with(documents=dropped + retained + filler_docs)
    index = documents.build_knowledge_base(spark, data_dir, folder)
    assert_rows(index.select("doc_id", "chunk_text"), retained + filler_docs[:wordings])
    assert [ids.count() for ids in materialized] == [listed]


def test_rebuild_applies_updates_and_removes_new_duplicates(spark, data_with, folder):
    def build(*docs):
        return documents.build_knowledge_base(
            spark, data_with(documents=list(docs)), folder
        )

    assert build().isEmpty()
    build((2, "pump"), (3, "valve"), (4, "fan"))
    current = [(1, "Pump"), (3, "VALVE"), (4, "fan")]
    assert_rows(build(*current, (2, "pump")).select("doc_id", "chunk_text"), current)
    unchanged = table(spark, "doc_id bigint, text string, source string", current)
    assert PassageIndex(spark, folder).refresh(unchanged) is None


def test_refresh_embeds_incrementally(spark, folder):
    def refresh(texts, model):
        index = PassageIndex(spark, folder, model=model)
        version = index.refresh(
            table(spark, "doc_id int, text string", list(texts.items()))
        )
        vectors = {row.doc_id: row.embedding[0] for row in index.passages().collect()}
        return vectors, {
            doc_id: tuple(rest) for doc_id, *rest in rows(index.changes(version))
        }

    refresh({1: "kept", 2: "old " * 300, 3: "gone", 4: " "}, ConstantModel(1))
    current = {1: "kept", 2: "new", 3: None, 4: " ", 5: "kept"}
    vectors, changes = refresh(current, ConstantModel(2))
    assert vectors == {1: 1, 2: 2, 5: 2}
    assert changes == {
        1: ("unchanged", 1, 0),
        2: ("changed", 1, 1),
        3: ("deleted", 0, 0),
        4: ("unchanged", 0, 0),
        5: ("added", 1, 1),
    }
    assert refresh(current, ConstantModel(3))[0] == vectors
    assert refresh(current, ConstantModel(4, name="newer"))[0] == {1: 4, 2: 4, 5: 4}


def test_refresh_supports_schema_evolution(spark, folder):
    index = PassageIndex(spark, folder)
    docs = table(
        spark, "doc_id int, text string, source string", [(1, "a", "web"), (2, "b")]
    )
    for snapshot in (docs.drop("source"), docs, docs.drop("source")):
        index.refresh(snapshot)
        metadata = index.passages().drop("chunk_no", "chunk_text", "embedding")
        assert_rows(metadata, snapshot.drop("text"))


def test_refresh_writes_only_changed_documents(spark, folder):
    index = PassageIndex(spark, folder)
    corpus = spark.range(50).selectExpr("id doc_id", "'a' text")
    index.refresh(corpus)
    files_before = data_files(folder)
    assert index.refresh(corpus) is None and data_files(folder) == files_before
    index.refresh(corpus.withColumn("text", expr("if(doc_id = 7, 'b', text)")))
    [(new_file, _)] = data_files(folder).items() - files_before.items()
    assert spark.read.parquet(f"{folder}/{new_file}").first().doc_id == 7
    assert (
        files_before.items() < data_files(folder).items()
        and index.passages().count() == 50
    )


def test_index_contents_are_independent_of_redacted_values(spark, folder):
    # The SSNs are synthetic test data.
    for ssn in ("123-45-6789", "321-54-9876"):
        df = table(spark, "doc_id int, text string", [(1, f"my ssn is {ssn} thanks")])
        PassageIndex(spark, f"{folder}/{ssn}").refresh(df)
    left, right = (
        spark.read.parquet(f"{folder}/{ssn}") for ssn in ("123-45-6789", "321-54-9876")
    )
    assert rows(left.drop("_run")) == rows(right.drop("_run"))


def test_refresh_recovers_from_failure_after_ledger_write(spark, folder):
    def refresh(text, value):
        index = PassageIndex(spark, folder, model=ConstantModel(value))
        index.refresh(table(spark, "doc_id int, text string", [(1, text)]))
        return index.passages().first().chunk_text

    refresh("old", 1)
    with pytest.raises(PySparkException):
        refresh("new", float("nan"))
    assert refresh("new", 1) == "new"


def test_text_search_matches_brute_force(spark, sample_data, folder):
    def encode(text):
        buckets = [
            zlib.crc32(w.decode().lower().encode()) % 256 for w in text.encode().split()
        ]
        return np.bincount(buckets, minlength=256)

    hits = documents.search_knowledge_base(spark, sample_data, folder)
    passages = sorted(run_sql(documents.KNOWLEDGE_BASE_PASSAGES_SQL, sample_data)[1])
    queries = run_sql("FROM benchmark", sample_data)[1]
    score_matrix = cosine_similarities(
        [encode(q[1]) for q in queries], [encode(p[3]) for p in passages]
    ).round(6)
    grants_sql = "SELECT principal, list('src' || grant_value) FROM access_grants"
    grants_sql += " WHERE grant_kind = 'collection' GROUP BY 1"
    expected = []
    for role, sources in run_sql(grants_sql, sample_data)[1]:
        for (item_id, _), scores in zip(queries, score_matrix):
            permitted = [
                i
                for i in np.argsort(-scores, kind="stable")
                if passages[i][2] in sources
            ]
            top_k = enumerate(permitted[:5], 1)
            expected += [
                (role, item_id, rank, *passages[i], float(scores[i]))
                for rank, i in top_k
            ]
    assert len({row[5] for row in expected}) < len({passage[2] for passage in passages})
    assert_rows(hits, expected)


def make_vector_table(spark, matrix, key="vec_id"):
    return table(
        spark, f"{key} bigint, embedding array<float>", list(enumerate(matrix.tolist()))
    )


def cosine_similarities(queries, vectors):
    left, right = (np.asarray(m, np.float32).astype(float) for m in (queries, vectors))
    left, right = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (left, right))
    return np.array([(query * right).sum(axis=1) for query in left])


@pytest.mark.parametrize("limits", [{}, {"max_broadcast_bytes": 0, "tile_rows": 16}])
def test_exact_search_matches_brute_force(spark, limits):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(40, 8))
    vectors = rng.normal(size=(150, 8))
    vectors[::3] = queries[0]
    expected = [
        (query_id, int(vec_id), float(scores[vec_id]), rank)
        for query_id, scores in enumerate(cosine_similarities(queries, vectors))
        for rank, vec_id in enumerate(np.argsort(-scores, kind="stable")[:3], 1)
    ]
    queries_df = make_vector_table(spark, queries, "question_id")
    candidates = generate_candidates(
        queries_df, make_vector_table(spark, vectors), 3, **limits
    )
    assert_rows(rank_hits(candidates, ["question_id"], 3), expected)


def test_search_filters_unauthorized_vectors_before_top_k(spark):
    vectors = [
        (1, "secret", [1.0, 0.0]),
        (2, "open", [1.0, 1.0]),
        (3, "open", [0.0, 1.0]),
    ]
    grants = [("guest", "open"), ("chief", "open"), ("chief", "secret")]
    hits = nearest_permitted_vectors(
        make_vector_table(spark, np.array([[1.0, 0.0]]), "question_id"),
        table(spark, "vec_id int, collection string, embedding array<float>", vectors),
        table(spark, "principal string, collection string", grants),
        count=1,
    )
    assert_rows(hits.select("principal", "vec_id"), [("guest", 2), ("chief", 1)])


def measure_recall(hits, vectors, k=5):
    """Validate hits and return recall@k: the fraction scoring at least the true k-th best score."""
    ids, matrix = zip(*rows(vectors.select("vec_id", "embedding")))
    index = {vec_id: i for i, vec_id in enumerate(ids)}
    scores = cosine_similarities(matrix, matrix)
    np.fill_diagonal(scores, -np.inf)
    k = min(k, len(ids) - 1)
    results = {vec_id: [] for vec_id in ids}
    for query_id, _, vec_id, score in sorted(rows(hits)):
        assert score == pytest.approx(scores[index[query_id], index[vec_id]], abs=1e-9)
        results[query_id].append((-score, vec_id))
    assert all(
        len(top_k) == k and top_k == sorted(set(top_k)) for top_k in results.values()
    )
    cutoffs = np.sort(scores, axis=1)[:, -k] - 1e-9
    return np.mean(
        [
            -score >= cutoffs[index[q]]
            for q, top_k in results.items()
            for score, _ in top_k
        ]
    )


def test_approximate_search_recall_on_stored_embeddings(spark, data_dir):
    vectors = similarity.filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    assert (
        measure_recall(similarity.retrieve_similar_approx(spark, data_dir), vectors)
        >= 0.8
    )


def test_approximate_search_recall_with_clusters_duplicates_and_outliers(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(12, 16))[rng.integers(12, size=1500)]
    matrix += rng.normal(scale=0.2, size=matrix.shape)
    matrix[::3], matrix[1:20:3] = matrix[0], rng.normal(size=(7, 16))
    vectors = make_vector_table(spark, matrix)
    assert (
        measure_recall(find_approximate_neighbours(vectors, 5, tile_rows=25), vectors)
        >= 0.85
    )


def test_multi_probe_search_does_not_materialize_per_probe_rows(spark, monkeypatch):
    materialized = []

    def materialize_spy(df, purpose):
        materialized.append(materialize(df, purpose))
        return materialized[-1]

    monkeypatch.setattr(approximate, "materialize", materialize_spy)
    vectors = make_vector_table(spark, np.random.default_rng(3).normal(size=(1000, 64)))
    assert measure_recall(find_approximate_neighbours(vectors, 5), vectors) >= 0.85
    assert max(df.count() for df in materialized) <= 1000 * (5 + 1)


def test_sharded_and_join_based_search_return_same_hits(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(600, 16))
    # Collinear vectors make one cell exceed a shard; near-duplicates are hard to rank in float32.
    matrix[:120] = np.outer(2.0 ** np.arange(-60, 60), matrix[0])
    matrix[120:220] = matrix[120] + rng.normal(scale=1e-4, size=(100, 16))
    vectors = make_vector_table(spark, matrix)
    join_hits = find_approximate_neighbours(
        vectors, 5, tile_rows=25, max_broadcast_bytes=0
    )
    assert sorted(
        rows(find_approximate_neighbours(vectors, 5, tile_rows=25))
    ) == sorted(rows(join_hits))


@pytest.mark.parametrize(
    "matrix", [[[1, 0], [-1, 0]], [[1, 1], [2, 2], [3, 3], [0, 1]]]
)
def test_approximate_search_with_fewer_than_k_vectors(spark, matrix):
    vectors = make_vector_table(spark, np.array(matrix, float))
    assert measure_recall(find_approximate_neighbours(vectors, 5), vectors) == 1
