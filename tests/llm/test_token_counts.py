import os
import shutil
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lower

from lakeworks.llm.queries import TOKENIZER_FILE, document_token_counts
from lakeworks.llm.token_counts import Tokenizer, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_stored_rows
from tests.support import assert_rows, data_files


def vocabulary(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name, texts):
    if name.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(
            model_file=vocabulary(name)
        ).encode(texts)
    else:
        model = tokenizers.Tokenizer.from_file(vocabulary(name))
        encoded = [model.encode(text, add_special_tokens=False).ids for text in texts]
    return list(map(len, encoded))


def test_tokenizers_sharing_a_cache_match_reference_counts(spark, folder):
    corpus = [
        *enumerate([*EDGE_CASE_TEXTS, "long text " * 110_000, "x"]),
        (3, "x"),
        (None, "no id"),
    ]
    texts = [text or "" for _, text in corpus]
    for name in (TOKENIZER_FILE, "word_bpe_49k.json"):
        tokenizer = Tokenizer.from_file(vocabulary(name))
        expected = [
            (doc_id, len(text.encode()), count, False)
            for (doc_id, _), text, count in zip(
                corpus, texts, reference_token_counts(name, texts)
            )
        ]
        assert_rows(count_tokens(documents(spark, corpus), tokenizer, folder), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, folder):
    def count_and_get_cache_hits(corpus):
        tokenizer = Tokenizer.from_file(vocabulary())
        actual = count_tokens(
            documents(spark, corpus), tokenizer, folder, lower
        ).collect()
        assert len(actual) == len(corpus) and all(row.n_tokens == 1 for row in actual)
        return {row.doc_id for row in actual if row.was_cached}

    assert (
        count_and_get_cache_hits(
            [(n, "same") for n in range(500)] + [(0, "same"), (-1, "other")]
        )
        == set()
    )
    assert spark.read.parquet(folder).count() == 2
    assert count_and_get_cache_hits([(1, "SAME"), (2, "new")]) == {1}
    assert spark.read.parquet(folder).count() == 3

    for append_dir in list(Path(folder).glob("*/append=*")):
        shutil.copytree(append_dir, f"{append_dir}_by_an_overlapping_run")
    (append_dir.parent / "append=stopped").mkdir()
    (append_dir.parent / "append=stopped" / "part-0.parquet").write_text("half written")
    files_before = data_files(folder)
    assert count_and_get_cache_hits([(1, "same"), (2, "new")]) == {1, 2}
    assert data_files(folder) == files_before


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="vocabulary"):
        Tokenizer.from_file(vocabulary("byte_bpe_50k.tiktoken"))


def test_sample_corpus_matches_reference_counts(spark, sample_data):
    ids, texts = zip(*read_stored_rows(sample_data, "documents", "doc_id", "text"))
    counts = reference_token_counts(TOKENIZER_FILE, list(texts))
    expected = [
        (n, len(text.encode()), c, c > 4096) for n, text, c in zip(ids, texts, counts)
    ]
    assert_rows(document_token_counts(spark, sample_data), expected)
