"""Tests for token ids against the tokenizers library, and for their ORC storage."""

import pickle
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, generate_prose
from tests.support.comparing import assert_rows, values
from tierline.llm import queries, token_files, tokenizing
from tierline.llm.tokenizing import Vocabulary, vocabulary_path

VOCABULARY_FILES = [queries.STORED_VOCABULARY, queries.COUNTED_VOCABULARY]
TEXT_FRAGMENTS = [
    *"aZé1.,!' \n\t\x1c\x85\u00a0\u2003\u3000\u0301Σ日",
    "'s",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@cache
def library(name):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def wordwise(name):
    return Vocabulary(vocabulary_path(name), by_word=True).encoder()


def reference_token_ids(text, name=queries.STORED_VOCABULARY):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(vocabulary_path(queries.STORED_VOCABULARY), by_word=True)


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_wordwise_encoding_matches_full_text_encoding(name, texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    assert wordwise(name)(sliced).to_pylist() == [
        reference_token_ids(text, name) for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_wordwise_encoding_handles_length_changing_normalization(name):
    # Hangul letters that compose, and letters that decompose or grow when lower-cased.
    letters = "\u1100\u1161\u11a8\uac00\u0958\ufb2c\u0f43\u212bİǅẞaé𐐀"
    rng = random.Random(0)
    words = [
        "a" + "".join(rng.choices(letters, k=rng.randrange(7))) for _ in range(2000)
    ]
    for text in (" ".join(words), " ".join(sorted(words))):
        assert wordwise(name)(pa.array([text])).to_pylist() == [
            reference_token_ids(text, name)
        ]


def test_full_word_cache_does_not_change_results(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    encoder = vocabulary.encoder()
    for text in (generate_prose(200, seed) for seed in range(3)):
        assert encoder(pa.array([text])).to_pylist() == [reference_token_ids(text)]


def test_only_new_and_overlong_words_miss_cache():
    cache_misses = []
    long_word = " " + "x" * tokenizing.MAX_CACHED_WORD_LENGTH

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words], tokenizing.TOKEN_IDS_TYPE)

    encoder = tokenizing.WordwiseEncoder(encode_as_lengths)
    encoder(pa.array([f"a bb bb{long_word}"]))
    second_result = encoder(pa.array([f"a ccc{long_word} bb", ""]))
    assert second_result.to_pylist() == [[1, 4, len(long_word), 3], []]
    assert cache_misses == ["a", " bb", long_word, " ccc", long_word]


def test_wordwise_encoding_rejects_prepend_normalizer(tmp_path):
    tokenizer = Tokenizer(models.BPE({"^": 0, "o": 1}, []))
    tokenizer.normalizer = normalizers.Prepend("^")
    tokenizer.save(path := str(tmp_path / "marked.json"))
    assert Vocabulary(path).encoder()(pa.array(["o o"])).to_pylist() == [[0, 1, 1]]
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary(path, by_word=True).encoder()


def test_pickled_encoder_can_treat_special_tokens_as_plain_text(vocabulary):
    encoder = pickle.loads(
        pickle.dumps(Vocabulary(vocabulary.path, True, True).encoder())
    )
    assert (
        len(encoder(pa.array(["<|endoftext|>"]))[0])
        > len(reference_token_ids("<|endoftext|>"))
        == 1
    )


def test_encodes_edge_case_rows(odd_docs, vocabulary):
    encoded = tokenizing.encode(odd_docs, vocabulary).select("doc_id", "token_ids")
    assert_rows(
        encoded,
        [(doc_id, reference_token_ids(text)) for doc_id, text in EDGE_CASE_ROWS],
    )


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, odd_docs, vocabulary, tmp_path
):
    token_files.write_tokens(
        odd_docs, path := str(tmp_path / "tokens"), vocabulary, end_id=2
    )
    stored = token_files.add_checksums(token_files.read_tokens(spark, path)).collect()
    stored.sort(key=lambda row: row.start)
    expected = [
        (doc_id, [*reference_token_ids(text), 2]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows([(row.doc_id, row.token_ids) for row in stored], expected)

    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [None, *sorted(doc_ids[1:])]
    offset = 0
    for row in stored:
        assert (row.start, row.n_tokens) == (offset, len(row.token_ids))
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4"))
        offset += row.n_tokens
    assert token_files.read_manifest(spark, path).count() > 3
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        token_files.write_tokens(odd_docs, path, vocabulary)


def test_empty_input_writes_empty_dataset(spark, no_docs, vocabulary, tmp_path):
    token_files.write_tokens(no_docs, path := str(tmp_path / "tokens"), vocabulary)
    assert (
        token_files.add_checksums(token_files.read_tokens(spark, path)).collect() == []
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, vocabulary, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 1)
    even_id_docs = create_documents_df(
        spark, [(2 * i, generate_prose(20, i)) for i in range(6000)]
    )
    layout = token_files.ShardLayout(stripe_bytes=16_384, rows_per_index_entry=1000)
    token_files.write_tokens(
        even_id_docs, str(tmp_path / "tokens"), vocabulary, layout=layout
    )
    (shard,) = map(str, Path(tmp_path, "tokens", "shards").glob("*.orc"))
    orc_file = pyarrow.orc.ORCFile(shard)
    assert orc_file.nstripes >= 4 and orc_file.row_index_stride == 1000
    assert orc_file.file_version == "0.12"
    assert orc_file.read(["doc_id"])["doc_id"].to_pylist() == list(range(0, 12_000, 2))

    def count_scanned_rows(doc_id):
        lookup = spark.read.orc(shard).filter(F.col("doc_id") == doc_id)
        lookup.collect()
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    # An odd id falls within a row group's min/max range, so only the Bloom filter rules it out.
    assert count_scanned_rows(5001) == 0

    configure("spark.sql.files.maxPartitionBytes", 32_768)
    tokens = token_files.read_tokens(spark, str(tmp_path / "tokens"))
    assert (
        len(set(values(tokens.select(F.spark_partition_id().alias("task")), "task")))
        >= 4
    )


def test_sample_matches_reference_tokenizer(spark, sample_dir, sample_docs):
    expected, start = [], 0
    for row in sample_docs.orderBy("doc_id").collect():
        ids = np.array([*reference_token_ids(row.text), queries.EOS_TOKEN_ID], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_tokens(spark, sample_dir), expected)
