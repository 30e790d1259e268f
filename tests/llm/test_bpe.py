import hashlib
import random
import string

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tests.llm.texts import (
    assert_same_rows,
    create_corpus_df,
    edge_case_documents,
    load_sample_documents,
)
from tillwatch.llm.bpe import decode, encode
from tillwatch.llm.queries import load_standard_vocabulary, token_round_trip
from tillwatch.llm.splitting import (
    SPLIT_PATTERN,
    build_character_class_table,
    split_words,
)
from tillwatch.llm.vocabulary import Vocabulary


def build_reference_encoder(vocabulary):
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_round_trip(spark, documents, vocabulary, **options):
    encoded_df = encode(create_corpus_df(spark, documents), vocabulary, **options)
    reference_encoder = build_reference_encoder(vocabulary)
    rows = encoded_df.select(
        "doc_id", "token_ids", decode("token_ids", vocabulary)
    ).collect()
    assert_same_rows(
        [(doc_id, ids, bytes(decoded)) for doc_id, ids, decoded in rows],
        [
            (doc_id, reference_encoder(text), (text or "").encode())
            for doc_id, text in documents
        ],
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    rng = random.Random(1)
    alphabet = string.printable + "'''   \x00\x1c\x1f\x85\xa0 　​é́ßİ²½٣漢字かな😀﻿"
    texts = ["".join(rng.choices(alphabet, k=300)) for _ in range(40)]
    texts += [
        "I'll say it's <|endoftext|>, THEY'RE  done \n\n",
        "a" * 511,
        "a" * 100_001,
        " " * 3000 + "x",
    ]
    texts += [
        "".join(rng.choices(string.ascii_letters, k=length))
        for length in (512, 513, 20_000)
    ]
    documents = [*enumerate(texts), *edge_case_documents()]
    assert_round_trip(
        spark,
        documents,
        load_standard_vocabulary(),
        block_bytes=4000,
        sample_bytes=100_000,
    )


def test_split_words_matches_split_pattern():
    rng = random.Random(3)
    char_classes = build_character_class_table()
    fragments = [*"''strevmld   \n\t1.\x00\x1c\x85\xa0é²漢😀𝒜", "'ll", "'re"]
    for _ in range(300):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12)))
            for _ in range(rng.randint(1, 80))
        ]
        words, counts = split_words([text.encode() for text in texts], char_classes)
        matches_per_text = [regex.findall(SPLIT_PATTERN, text) for text in texts]
        assert words.to_pylist() == [
            word.encode() for matches in matches_per_text for word in matches
        ]
        assert counts.tolist() == [len(matches) for matches in matches_per_text]


def test_merge_can_enable_lower_rank_merge(spark):
    vocabulary = Vocabulary(
        [
            *(bytes([byte]) for byte in range(256)),
            b"aab",
            b"baa",
            b"ba",
            b"aa",
            b"aaaa",
            b"bb",
        ]
    )
    rng = random.Random(2)
    texts = ["".join(rng.choices("aab", k=length)) for length in [*range(600), 2000]]
    assert_round_trip(spark, list(enumerate(texts)), vocabulary)
    assert_round_trip(spark, [], vocabulary)
    assert_round_trip(spark, [(1, None)], vocabulary)


def test_decode_preserves_partial_characters_and_skips_unknown_ids(spark):
    vocabulary = Vocabulary([bytes([byte]) for byte in range(256)])
    ids_df = spark.createDataFrame(
        [([0xC3, 999, -1, None, 0x41],), ([],), (None,)], "ids array<int>"
    )
    assert [
        value for (value,) in ids_df.select(F.hex(decode("ids", vocabulary))).collect()
    ] == ["C341", "", None]


def test_rank_file_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary.read(str(tmp_path / "ranks"))


def test_query_matches_tiktoken_on_sample_corpus(spark, small_data):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoder = build_reference_encoder(load_standard_vocabulary())
    encoded = [
        (doc_id, text, encoder(text))
        for doc_id, text in load_sample_documents(small_data)
    ]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_rows(token_round_trip(spark, small_data).collect(), expected)
