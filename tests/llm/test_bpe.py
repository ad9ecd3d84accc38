from __future__ import annotations

import unicodedata
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from shelfcast.llm.bpe import (
    PrefixCoder,
    Vocabulary,
    decode_tokens,
    encode_revisions,
    encode_texts,
)
from shelfcast.llm.pieces import SPLIT_PATTERN, make_pretokenizer
from shelfcast.llm.queries import load_multilingual_vocabulary, token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    random_text,
    collect_records,
    stored,
    with_conflicting_columns,
)

TEXTS = st.text("aaabeilnst '\n1.é语😀", max_size=60)


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def coder(vocabulary):
    return PrefixCoder(vocabulary)


@pytest.fixture(scope="module")
def expected_ids(coder):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_with_tables(coder: PrefixCoder, text: str) -> list[int]:
    return [
        token
        for piece in coder.split(pa.array([text]))[0].as_py()
        for token in coder.append([], piece)
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("''  \n\xa0\x1cstrevmlld1!é😀", max_size=12), max_size=6))
def test_batch_split_matches_regex_pretokenizer(coder, texts):
    batch = pa.array(texts, pa.string())
    assert (
        coder.split(batch).to_pylist()
        == make_pretokenizer(f"(?:{SPLIT_PATTERN})")(batch).to_pylist()
    )


@settings(deadline=None)
@given(st.text("aaabeilnsté", max_size=40))
def test_prefix_table_encodes_every_prefix(coder, expected_ids, word):
    table = coder.append([], word.encode())
    for prefix in (word[:end].encode() for end in range(1, len(word) + 1)):
        assert coder.ids(prefix, table[: len(prefix)]) == expected_ids(prefix.decode())


@settings(deadline=None, max_examples=300)
@given(
    TEXTS, TEXTS, TEXTS, TEXTS, st.sampled_from(["", "a" * 99, "listen" * 30, " " * 80])
)
def test_incremental_encoding_matches_full_encoding(
    coder, prefix, removed, inserted, repeated_text, suffix
):
    old_text = prefix + removed + repeated_text + suffix
    new_text = prefix + inserted + repeated_text + suffix
    revised = [
        token
        for _, table in coder.revise(
            old_text, encode_with_tables(coder, old_text), new_text
        )
        for token in table
    ]
    assert revised == encode_with_tables(coder, new_text)


def test_edit_recomputes_only_nearby_entries(coder, monkeypatch):
    old_text = (
        random_text(1, 500)
        + " "
        + "".join(random_text(2, 500).replace(".", "").split())
        + " "
        + random_text(3, 500)
    )
    tables = encode_with_tables(coder, old_text)
    append_calls = []
    original_append = coder.append
    monkeypatch.setattr(
        coder,
        "append",
        lambda table, data: append_calls.append(data) or original_append(table, data),
    )
    list(
        coder.revise(
            old_text,
            tables,
            old_text[: len(old_text) // 2] + "zzz" + old_text[len(old_text) // 2 :],
        )
    )
    assert 3 <= len(append_calls) < 2 * coder.longest


def test_token_ids_match_tiktoken_on_edge_cases(spark, vocabulary, expected_ids):
    assigned_chars = [
        chr(code_point)
        for code_point in range(0x12000)
        if unicodedata.category(chr(code_point)) not in ("Cs", "Cn")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> I'll  DON'T\n\n  x   ",
        "a" * 20_001,
        "=" * 999 + " " * 300,
        " ".join(
            f"a{character}1 {character}{character}" for character in assigned_chars
        ),
        random_text(4, 200_000),
        "\n".join(
            token.decode(errors="ignore") for token in vocabulary.tokens.values()
        ),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    actual = collect_records(
        encode_texts(
            with_conflicting_columns(make_docs_df(spark, rows)),
            vocabulary,
            round_trip=True,
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary, expected_ids):
    sequences = [
        expected_ids("héllo"),
        [],
        None,
        [1, None],
        [1, 999_999],
        [-1],
        expected_ids("last"),
    ]
    actual = collect_by_id(
        decode_tokens(
            make_docs_df(
                spark, enumerate(sequences), "doc_id long, token_ids array<int>"
            ),
            vocabulary,
        )
    )
    assert [actual[doc_id]["decoded"] for doc_id in range(len(sequences))] == [
        "héllo".encode(),
        b"",
        None,
        None,
        None,
        None,
        b"last",
    ]


def test_prefix_tables_can_be_reused_for_next_revision(spark, vocabulary, expected_ids):
    schema = "doc_id long, text string, old_text string, old_last_tokens array<int>"
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "internation"])
    ]
    initial_df = encode_revisions(make_docs_df(spark, rows, schema), vocabulary)
    revised_df = initial_df.select(
        concat("text", lit("ally")).alias("text"),
        col("text").alias("old_text"),
        col("last_tokens").alias("old_last_tokens"),
    )
    for row in collect_records(encode_revisions(revised_df, vocabulary)):
        assert row["token_ids"] == expected_ids(row["text"] or "")


def test_rejects_invalid_vocabularies():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="ranks before"):
        Vocabulary.from_ranks(single_bytes | {b"abc": 256, b"ab": 257})


def test_empty_table(spark, vocabulary):
    assert collect_records(encode_texts(make_docs_df(spark, []), vocabulary)) == []


def test_round_trip_digests_on_sample_corpus(spark, medium_dir, expected_ids):
    actual = collect_by_id(token_round_trip(spark, medium_dir))
    for doc in stored(medium_dir):
        token_ids = expected_ids(doc["text"])
        assert actual[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": sha256(",".join(map(str, token_ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(doc["text"].encode()).hexdigest(),
        }
